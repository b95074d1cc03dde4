"""Tests for file and table I/O: lossless round trips and consistency after failures."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_table, collect_sorted_rows
from tillsight.models.storage import load_model
from tillsight.sources.csv_files import read_csv, write_csv
from tillsight.sources.keyed_table import KeyedTable
from tillsight.sources.outputs import write_outputs
from tillsight.sources.tables import import_csv, read_table

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)
KEY_VALUE_SCHEMA = "k int, v string"

# Synthetic strings chosen to exercise CSV edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    '"',
    '""',
    'say "hi"',
    "a,b;c\td",
    "back\\slash\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo",
    "ends\r",
    "\n",
    "#hash",
    "null",
    "\\N",
    "é😀",
    "\ufeffmark",
    "nul\0inside",
    "text",
    "long " * 300_000,
]


@pytest.mark.parametrize("separator", [",", ";", "\t"])
def test_csv_round_trip_is_lossless(spark, table, tmp_path, separator):
    rows = [
        (text, row_id, row_id / 7 if row_id else None, text)
        for row_id, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = table(rows, "text string, id int, share double, again string").repartition(3)
    for _ in range(2):
        write_csv(df, str(tmp_path / "csv"), separator)
    reloaded = read_csv(
        spark, str(tmp_path / "csv"), df.schema, separator, multiline=True
    )
    assert collect_sorted_rows(reloaded) == collect_sorted_rows(df)
    assert reloaded.count() == len(EDGE_CASE_STRINGS) and collect_sorted_rows(
        reloaded.select("again")
    ) == collect_sorted_rows(df.select("again"))


def test_csv_schema_inference_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b"k;x;v\r\n1;2.5;a\r\n2;;b\r\n")
    df = read_csv(spark, str(tmp_path / "in.csv"), separator=";")
    assert df.dtypes == [("k", "int"), ("x", "double"), ("v", "string")]
    assert collect_sorted_rows(df) == [(1, 2.5, "a"), (2, None, "b")]


@pytest.mark.parametrize("content", ["k,v\none,a\n", "k,v\n1,a,extra\n", "v,k\n1,2\n"])
def test_malformed_csv_fails(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(SPARK_EXCEPTIONS):
        read_csv(spark, str(tmp_path / "in.csv"), KEY_VALUE_SCHEMA).collect()


def test_upserts_insert_update_and_compact(spark, table, tmp_path):
    target = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], max_changes=3)
    expected = {}
    assert target.read().isEmpty() and target.superseded_folders() == []
    for step in range(6):
        changes = {0: f"changed {step}", step: f"new {step}"}
        target.upsert(table(changes.items(), KEY_VALUE_SCHEMA))
        expected |= changes
        assert dict(
            target.read().collect()
        ) == expected and target.read().count() == len(expected)
    assert len(target.superseded_folders()) == 4


def test_compaction_rewrites_only_changed_buckets(spark, table, tmp_path):
    target = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], max_changes=0, bucket_count=4
    )
    expected = {}
    files = []
    for changes in (dict.fromkeys(range(40), "old"), {7: "new"}):
        target.upsert(table(changes.items(), KEY_VALUE_SCHEMA))
        expected |= changes
        files.append(set(target.read().inputFiles()))
    assert collect_sorted_rows(target.read()) == sorted(expected.items())
    assert (len(files[1]), len(files[0] & files[1])) == (4, 3)
    assert ["_bucket=" in folder for folder in target.superseded_folders()] == [
        False,
        True,
        False,
    ]


def test_failed_upsert_leaves_table_unchanged(spark, table, tmp_path):
    target = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    target.upsert(table([(1, "old")], KEY_VALUE_SCHEMA))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "int(id) AS k", "IF(id = 3, raise_error('stop'), 'half') AS v"
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        target.upsert(failing_df)
    assert collect_sorted_rows(target.read()) == [(1, "old")]
    target.upsert(table([(2, "new")], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(target.read()) == [(1, "old"), (2, "new")]


def test_load_model_rejects_references_to_arbitrary_code(spark, tmp_path):
    for version, qualified_name in enumerate(
        ["subprocess.Popen", "tillsight.sources.files.write_text"], start=1
    ):
        version_dir = tmp_path / f"{version:06d}"
        version_dir.mkdir()
        (version_dir / "model.json").write_text(
            f'{{"class": "{qualified_name}", "fields": {{}}}}'
        )
        (version_dir / "_SUCCESS").touch()
        with pytest.raises(ValueError, match="may not refer"):
            load_model(spark, str(tmp_path))


def test_write_outputs_only_overwrites_previous_outputs(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report/notes.txt").write_text("keep me")
    for outputs in (
        {"csv": {"report": spark.range(1)}},
        {"tables": {"report": spark.range(1)}},
    ):
        with pytest.raises(FileExistsError):
            write_outputs(spark, str(tmp_path), **outputs)
    with pytest.raises(ValueError, match="cannot name"):
        write_outputs(spark, str(tmp_path / "report/sub"), csv={"..": spark.range(1)})
    assert (tmp_path / "report/notes.txt").read_text() == "keep me"


def test_csv_files_can_be_imported_as_a_table(spark, tiny_dir, tmp_path):
    for name in ("movies", "invoice_lines"):
        original = read_table(spark, tiny_dir, name)
        json_columns = {
            column: F.to_json(column)
            for column, dtype in original.dtypes
            if dtype.startswith("array")
        }
        write_csv(original.withColumns(json_columns), str(tmp_path / name), ";")
        import_csv(spark, str(tmp_path / name), str(tmp_path), name, ";")
        assert_same_table(read_table(spark, str(tmp_path), name), original.toArrow())
