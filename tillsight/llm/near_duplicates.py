"""Group near-duplicate documents using b-bit MinHash, verifying candidates against their full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import iter_text_chunks
from tillsight.llm.components import connected_components
from tillsight.llm.minhash import MinHash
from tillsight.llm.tables import has_words, unnest_row, nest_row
from tillsight.llm.tiles import find_spanning_edges
from tillsight.operators.joins import broadcast_if_small, join_lookup
from tillsight.operators.ordering import first_per_group
from tillsight.runtime import checkpoint

# Small enough for a chunk's shingles to stay in the CPU cache across all permutations.
_SKETCH_BYTES = 1 << 20


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Group near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Near-duplicates, as defined by `minhash`, are connected by edges. `component_id` is the smallest `doc_id` in a
    document's connected component, and only the document with that id is `kept`.

    1. Sketch the texts in one pass. Connect documents with identical shingle sets and pick one representative.
    2. Compare signatures within each LSH bucket and merge likely pairs into candidate groups.
    3. Shuffle only the candidates' texts and compare them exactly within each group.

    No step materializes all pairs in a group, caps its size, or needs it to fit in one task; see
    `find_spanning_edges`.

    A null or blank text has no shingles and no edges. Rows that share a `doc_id` count as one document with the
    edges of all its texts, and each row is returned. A row with a null `doc_id` has no edges and is kept, with a
    null component. Other columns are ignored, and empty input returns an empty result.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _SKETCH_BYTES):
            yield pa.record_batch(
                {"node": chunk["node"], **minhash.sketch(chunk["text"])}
            )

    texts = documents.select(
        F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")
    )
    schema = "node long, n_shingles long, fingerprint binary, signature binary, buckets array<long>"
    sketches = checkpoint(texts.mapInArrow(sketch_batches, schema))

    valid_sketches = sketches.filter("node IS NOT NULL AND n_shingles > 0")
    representatives = checkpoint(
        first_per_group(valid_sketches, ["fingerprint"], ["node"])
    )
    fingerprint_groups = valid_sketches.groupBy("fingerprint").agg(
        F.min("node").alias("root"), F.max("node").alias("last")
    )
    exact_duplicates = join_lookup(
        valid_sketches,
        checkpoint(fingerprint_groups.filter("root < last")),
        ["fingerprint"],
    )

    candidates = _find_candidate_groups(representatives, minhash)
    candidate_texts = texts.withColumnRenamed("text", "payload").join(
        broadcast_if_small(candidates), "node"
    )
    verified_edges = find_spanning_edges(
        checkpoint(candidate_texts.filter(has_words("payload")).distinct()),
        minhash.matches,
    )

    components = checkpoint(
        connected_components(
            verified_edges.select("node", "root").union(
                exact_duplicates.select("node", "root")
            )
        )
    )
    labelled = sketches.select("node", "n_shingles").join(
        broadcast_if_small(components), "node", "left"
    )
    return labelled.selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as `kept`, with all their columns.

    Rows that share a `doc_id` are deduplicated to the one whose text sorts first in code point order.
    """
    groups = near_duplicate_groups(documents, minhash).filter("doc_id IS NOT NULL")
    doc_status = groups.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicates = checkpoint(doc_status.filter("NOT kept OR rows > 1"))
    rows = nest_row(documents, doc_id=F.col("doc_id").cast("long"))
    deduplicated = rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    if (repeated_ids := duplicates.filter("kept").select("doc_id")).count():
        versions = rows.join(broadcast_if_small(repeated_ids), "doc_id", "semi")
        deduplicated = deduplicated.unionByName(
            first_per_group(
                versions, ["doc_id"], [F.asc_nulls_last("row.text"), F.to_json("row")]
            )
        )
    return unnest_row(deduplicated, {})


def _find_candidate_groups(representatives: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each near-duplicate candidate's `group` and `centrality` (the total size of its shared LSH buckets)."""
    bucket_entries = representatives.select("node", F.explode("buckets").alias("group"))
    shared_buckets = checkpoint(
        bucket_entries.groupBy("group").count().filter("count > 1")
    )
    collisions = join_lookup(bucket_entries, shared_buckets, ["group"]).groupBy("node")
    colliding_nodes = collisions.agg(
        F.sum("count").alias("centrality"), F.collect_list("group").alias("groups")
    )
    candidates = checkpoint(
        colliding_nodes.hint("merge").join(
            representatives.selectExpr("node", "signature AS payload"), "node"
        )
    )

    bucket_members = candidates.select(
        F.explode("groups").alias("group"), "node", "centrality", "payload"
    )
    components = connected_components(
        find_spanning_edges(bucket_members, minhash.may_match)
    )
    node_groups = components.selectExpr(
        "root AS group", "explode(array(node, root)) AS node"
    ).dropDuplicates(["node"])
    return checkpoint(
        node_groups.hint("merge").join(candidates.select("node", "centrality"), "node")
    )
