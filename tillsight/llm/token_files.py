"""Write flat token files (raw token ids with a separator after each document) and count their tokens.

Tasks access the files through `pyarrow.fs` because Spark's binary file reader cannot read a byte range.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.batches import to_list_array, iter_text_chunks
from tillsight.llm.tokenizer import broadcast_encoder
from tillsight.runtime import checkpoint, compute_task_count
from tillsight.sources.files import qualify_path

BLOCK_TOKENS = 4 << 20

_BLOCKS_PER_TASK = 64


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    separator: int,
    tokenizer_path: str | None = None,
    id_type: str = "<u2",
) -> DataFrame:
    """Write the token ids of each `text`, followed by `separator`, to one new file per task in `output_dir`.

    Returns a manifest with one row per input row: `file`, `ordinal` (zero-based) and `doc_id`. A failed task may
    leave an orphan file that is not in the manifest. Null and empty texts are written as just the separator.
    Special tokens that appear literally in a text are encoded as ordinary text, so a special token is a safe
    separator. Any other separator id raises an error if an encoded text contains it.
    """
    spark = documents.sparkSession
    get_encoder, output_dir = broadcast_encoder(
        spark, tokenizer_path, specials_are_text=True
    ), qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        file_name = f"tokens-{uuid.uuid4().hex}.bin"
        docs_written = 0
        file_system, path = _resolve_uri(output_dir)
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{file_name}") as stream:
            for chunk in chain([first_chunk], chunks):
                ids, offsets = get_encoder().encode(chunk["text"])
                if (
                    separator in ids
                    or ids.max(initial=separator) > np.iinfo(id_type).max
                ):
                    raise ValueError(
                        f"The ids must fit {id_type} and differ from the separator {separator}."
                    )
                stream.write(np.insert(ids.astype(id_type), offsets[1:], separator))
                file, ordinals = pa.repeat(
                    f"{output_dir}/{file_name}", len(chunk)
                ), docs_written + np.arange(len(chunk))
                yield pa.record_batch(
                    {"file": file, "ordinal": ordinals, "doc_id": chunk["doc_id"]}
                )
                docs_written += len(chunk)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return checkpoint(
        texts.mapInArrow(write_partition, "file string, ordinal long, doc_id long")
    )


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the `file` path and size in `bytes` of files matching `pattern`, without reading them."""
    listing = spark.read.load(
        directory, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return listing.select(F.col("path").alias("file"), F.col("length").alias("bytes"))


def count_tokens(
    files: DataFrame,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return `file`, `ordinal`, `start`, `n_tokens` and `terminated` for each document, without using an index.

    Each block of each file is scanned for separators independently, so even one huge file uses all executors.
    A prefix scan over one summary row per block then gives each block the number of preceding documents and
    the end offset of the last one, which handles documents that span any number of blocks.

    `start` is the token offset within the file, and `n_tokens` excludes the separator. Adjacent separators
    delimit an empty document. Tokens after the last separator form a document with `terminated` set to false,
    and a trailing partial id is ignored. Empty files and rows with nulls are skipped, and duplicate file
    entries are read once.
    """
    bytes_per_token = np.dtype(id_type).itemsize

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (file, total_tokens, block_start) in enumerate(
                zip(*batch.to_pydict().values())
            ):
                file_system, path = _resolve_uri(file)
                num_tokens = min(block_tokens, total_tokens - block_start)
                with file_system.open_input_file(path) as stream:
                    ids = np.frombuffer(
                        stream.read_at(
                            num_tokens * bytes_per_token, block_start * bytes_per_token
                        ),
                        id_type,
                        num_tokens,
                    )
                ends = block_start + np.flatnonzero(ids == separator)
                if block_start + num_tokens == total_tokens and ids[-1] != separator:
                    ends = np.append(ends, total_tokens)
                yield batch.slice(row, 1).append_column(
                    "ends", to_list_array(ends, [0, len(ends)])
                )

    file_sizes = (
        files.selectExpr("file", f"bytes DIV {bytes_per_token} AS total")
        .filter("file IS NOT NULL AND total > 0")
        .distinct()
    )
    blocks = checkpoint(
        file_sizes.selectExpr(
            "*", f"explode(sequence(0L, total - 1, {block_tokens:d}L)) AS first"
        )
    )
    repartitioned = blocks.repartition(
        compute_task_count(files.sparkSession, blocks.count(), 1, _BLOCKS_PER_TASK)
    )
    scanned_blocks = checkpoint(
        repartitioned.mapInArrow(
            find_document_ends, "file string, total long, first long, ends array<long>"
        )
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = scanned_blocks.selectExpr(
        "file", "first", "size(ends) AS found", "array_max(ends) AS last_end"
    ).select(
        "file",
        "first",
        F.coalesce(F.sum("found").over(preceding_window), F.lit(0)).alias(
            "found_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    with_previous_ends = scanned_blocks.join(
        prefix_stats, ["file", "first"]
    ).withColumn(
        "previous",
        F.slice(F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")),
    )
    spans = with_previous_ends.select(
        "file", "total", "found_before", F.posexplode(F.arrays_zip("previous", "ends"))
    )
    return spans.selectExpr(
        "file",
        "found_before + pos AS ordinal",
        "col.previous + 1 AS start",
        "col.ends - col.previous - 1 AS n_tokens",
        "col.ends < total AS terminated",
    )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="/:@"))
