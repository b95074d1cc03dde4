"""Tests for the output files that jobs write in addition to returning a DataFrame."""

import pandas as pd
import pytest

from tests.support import read_pandas, read_report, collect_sorted_rows
from tillsight.models.storage import load_model
from tillsight.plans import evaluation, omnichannel, preparation, profiles, retail
from tillsight.sources.tables import read_table


def test_segment_exports(spark, tiny_dir, tmp_path):
    customers = retail.retail_rfm_segments(spark, tiny_dir, str(tmp_path)).toPandas()
    assert sorted(read_report(tmp_path / "customers").values.tolist()) == sorted(
        customers.values.tolist()
    )
    new_customer_ids = customers.customer_id[customers.segment == "new_customers"]
    assert sorted(read_report(tmp_path / "new_customers").customer_id) == sorted(
        new_customer_ids
    )


def test_exports_member_ids_per_audience(spark, tiny_dir, tmp_path):
    audiences = {
        "best": {"segments": ["champions"], "interests": ["KADIN", "ERKEK"]},
        "asleep": {"segments": ["hibernating"], "interests": ["COCUK"]},
    }
    members = omnichannel.omnichannel_campaign_audiences(
        spark, tiny_dir, str(tmp_path), audiences=audiences
    ).toPandas()
    for name in audiences:
        exported_ids = sorted(read_report(tmp_path / name).master_id)
        assert exported_ids and exported_ids == sorted(
            members.master_id[members.audience == name]
        )


def test_exports_top_shoppers_by_spend(spark, tiny_dir, tmp_path):
    omnichannel.channel_totals(spark, tiny_dir, str(tmp_path))
    spend = read_pandas(tiny_dir, "shoppers").eval("spend_online + spend_offline")
    assert list(read_report(tmp_path / "top_spend").spend) == pytest.approx(
        list(spend.nlargest(10))
    )


def test_scouting_ingest_writes_each_record_exactly_once_across_reruns(
    spark, tiny_dir, tmp_path
):
    for _ in range(2):
        lines = preparation.scouting_ingest(spark, tiny_dir, str(tmp_path)).toPandas()
    written_ids = pd.concat(
        pd.read_parquet(tmp_path / name).line_id
        for name in ("attributes", "labels", "quarantine")
    )
    assert sorted(written_ids) == sorted(lines.line_id[lines.status != "header"])


@pytest.mark.parametrize(
    "job",
    ["passenger_features", "clinical_features", "churn_features", "house_features"],
)
def test_feature_matrices_are_numeric_and_complete(spark, tiny_dir, tmp_path, job):
    row_count = getattr(preparation, job)(spark, tiny_dir, str(tmp_path)).count()
    features = pd.read_parquet(tmp_path / "matrix").iloc[:, 2:]
    assert (
        len(features) == row_count
        and features.select_dtypes("number").shape == features.shape
    )


def test_saved_preprocessor_reproduces_feature_matrix_for_subset(
    spark, tiny_dir, tmp_path
):
    preparation.clinical_model_features(spark, tiny_dir, str(tmp_path))
    unlabeled_df = read_table(spark, tiny_dir, "patients").where("outcome IS NULL")
    matrix_df = load_model(spark, str(tmp_path / "preparation")).matrix(
        unlabeled_df, ["patient_id", "outcome"]
    )
    assert collect_sorted_rows(matrix_df) == collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "matrix")).where("outcome IS NULL")
    )


def test_saved_encoder_decodes_wide_table(spark, tiny_dir, tmp_path):
    preparation.category_encoding(spark, tiny_dir, str(tmp_path))
    encoder = load_model(spark, str(tmp_path / "codes"))
    decoded_df = encoder.inverse().transform(spark.read.parquet(str(tmp_path / "wide")))
    columns = ["house_id", *encoder.outputs]
    assert encoder.outputs
    assert collect_sorted_rows(decoded_df.select(columns)) == collect_sorted_rows(
        read_table(spark, tiny_dir, "houses").select(columns)
    )


def test_exported_outliers_match_reported_counts(spark, tiny_dir, tmp_path):
    counts_df = profiles.outlier_report(
        spark, tiny_dir, str(tmp_path), lower=0.1, upper=0.9
    ).where("has_outliers")
    exported_counts = pd.read_parquet(tmp_path / "outliers").column_name.value_counts()
    assert {
        row.column_name: row.below + row.above for row in counts_df.collect()
    } == exported_counts.to_dict()


def test_confusion_matrix_with_an_exclusive_threshold(spark, data_dir, tmp_path):
    evaluation.classification_report(spark, data_dir, str(tmp_path), inclusive=False)
    patients = read_pandas(data_dir, "patients").dropna()
    actual = read_report(tmp_path / "confusion_matrix").pivot(
        index="label", columns="prediction", values="row_count"
    )
    assert (
        actual.values.tolist()
        == pd.crosstab(patients.outcome, patients.glucose > 140).values.tolist()
    )
