"""Jobs that cluster shoppers by behaviour: orders, spend, recency and tenure."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.customers.shoppers import BEHAVIOUR_COLUMNS, compute_behaviour_features
from tillsight.features.projection import Projection, fit_steps
from tillsight.features.scaling import MinMaxScale
from tillsight.functions.numbers import constant_array, double_array
from tillsight.inference.shape import skewness_tests
from tillsight.models.clustering import (
    MAX_PASSES,
    MICRO_CLUSTERS,
    MICRO_PASSES,
    ClusteringResult,
    cut_tree,
    find_elbow,
    kmeans,
    merge_tree,
    fit_micro_clusters,
    nearest_centre,
)
from tillsight.operators.profiling import describe_groups
from tillsight.plans.catalog import job
from tillsight.runtime import checkpoint, compute_task_count
from tillsight.sources.outputs import write_outputs
from tillsight.sources.tables import inline_table, read_table


def _load_scaled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load shoppers with `features` log-transformed, because they are heavy-tailed, and min-max scaled to [0, 1]."""
    shoppers_df = compute_behaviour_features(read_table(spark, data_dir, "shoppers"))
    log_transform = Projection(
        {f"log_{column}": f"log1p({column})" for column in BEHAVIOUR_COLUMNS}
    )
    scaled_df = fit_steps(
        shoppers_df, log_transform, MinMaxScale(log_transform.outputs)
    ).transform(shoppers_df)
    points_df = scaled_df.select(
        *shoppers_df.columns, double_array(log_transform.outputs).alias("features")
    )
    return checkpoint(
        points_df.repartition(
            compute_task_count(spark, shoppers_df.count(), min_rows=5_000), "master_id"
        )
    )


def _convergence_report(
    spark: SparkSession, results: Iterable[ClusteringResult]
) -> DataFrame:
    rows = [
        (len(result.centres), result.passes, result.converged) for result in results
    ]
    return inline_table(spark, rows, "centres int, passes int, converged boolean")


@job
def skewness_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each behaviour feature for skewness to identify which need a log transform before clustering."""
    shoppers_df = compute_behaviour_features(read_table(spark, data_dir, "shoppers"))
    return skewness_tests(shoppers_df, BEHAVIOUR_COLUMNS).withColumnRenamed(
        "column_name", "measure"
    )


@job
def kmeans_elbow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fewest: int = 2,
    most: int = 20,
    tolerance: float = 1e-3,
    max_passes: int = MAX_PASSES,
    summary_size: int = MICRO_CLUSTERS,
    summary_passes: int = MICRO_PASSES,
    seed: int = 42,
) -> DataFrame:
    """Compute the k-means cost for each k and flag the elbow as the recommended number of clusters.

    The `convergence` report shows whether each run converged within `max_passes`.
    """
    k_values = list(range(fewest, most + 1))
    results = kmeans(
        _load_scaled_points(spark, data_dir),
        k_values,
        seed,
        tolerance,
        max_passes,
        summary_size,
        summary_passes,
    )
    write_outputs(
        spark, out_dir, csv={"convergence": _convergence_report(spark, results)}
    )
    elbow_k = find_elbow(k_values, [result.cost for result in results])
    rows = [
        (k, round(result.sizes.sum()), result.cost, k == elbow_k)
        for k, result in zip(k_values, results)
    ]
    return inline_table(
        spark, rows, "k int, row_count bigint, cost double, is_elbow boolean"
    )


@job
def shopper_kmeans_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clusters: int = 7,
    tolerance: float = 1e-4,
    max_passes: int = MAX_PASSES,
    summary_size: int = MICRO_CLUSTERS,
    summary_passes: int = MICRO_PASSES,
    seed: int = 42,
) -> DataFrame:
    """Return each shopper's k-means cluster and their distance from its centroid.

    Reports the `clusters` in original units, their scaled `centres`, and the `convergence` within `max_passes`.
    """
    points_df = _load_scaled_points(spark, data_dir)
    (result,) = kmeans(
        points_df, [clusters], seed, tolerance, max_passes, summary_size, summary_passes
    )
    centroids = result.means.tolist()
    assigned_df = checkpoint(
        points_df.withColumn("cluster", nearest_centre(result) + 1)
    )
    schema = ", ".join(
        ["cluster int", *(f"{column} double" for column in BEHAVIOUR_COLUMNS)]
    )
    centroids_df = inline_table(
        spark, [(i, *centroid) for i, centroid in enumerate(centroids, start=1)], schema
    )
    reports = {
        "clusters": describe_groups(assigned_df, ["cluster"], BEHAVIOUR_COLUMNS),
        "centres": centroids_df,
    }
    write_outputs(
        spark,
        out_dir,
        csv=reports | {"convergence": _convergence_report(spark, [result])},
    )

    with_centroid_df = assigned_df.withColumn(
        "mean",
        F.element_at(constant_array(centroids, "array<double>"), F.col("cluster")),
    )
    squared_dist = " + ".join(
        f"pow(features[{i}] - mean[{i}], 2)" for i in range(len(BEHAVIOUR_COLUMNS))
    )
    return with_centroid_df.selectExpr(
        "master_id", "recency", "tenure", "cluster", f"sqrt({squared_dist}) AS distance"
    )


@job
def shopper_hierarchical_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clusters: int = 5,
    branches: int = 10,
    linkage: str = "ward",
    summary_size: int = MICRO_CLUSTERS,
    summary_passes: int = MICRO_PASSES,
    seed: int = 42,
) -> DataFrame:
    """Assign each shopper a cluster and a finer branch by cutting a dendrogram of micro-clusters at two levels.

    Reports the `clusters` in original units, the `merge_tree` above the branches, and the `convergence` of the
    `summary_size` micro-clusters within `summary_passes`.
    """
    points_df = _load_scaled_points(spark, data_dir)
    micro_clusters = fit_micro_clusters(points_df, seed, summary_size, summary_passes)
    merges = merge_tree(micro_clusters, linkage)
    (leaf_to_branch, branch_ids), (leaf_to_cluster, _) = cut_tree(
        merges, branches
    ), cut_tree(merges, clusters)
    leaf_df = checkpoint(
        points_df.withColumn("leaf", nearest_centre(micro_clusters)).drop("features")
    )
    assigned_df = leaf_df.withColumns(
        {
            "branch": leaf_to_branch[leaf_df.leaf],
            "cluster": leaf_to_cluster[leaf_df.leaf],
        }
    )

    top_merges = merges[len(merges) + 1 - len(branch_ids) :]
    node_names = {node: f"branch_{branch_id}" for node, branch_id in branch_ids.items()}
    node_names |= {m.node: f"merge_{i}" for i, m in enumerate(top_merges, start=1)}
    rows = [
        (node_names[m.node], node_names[m.left], node_names[m.right], m.size, m.height)
        for m in top_merges
    ]
    tree_df = inline_table(
        spark,
        rows,
        "node string, left string, right string, size bigint, height double",
    )
    reports = {
        "clusters": describe_groups(assigned_df, ["cluster"], BEHAVIOUR_COLUMNS),
        "merge_tree": tree_df,
    }
    write_outputs(
        spark,
        out_dir,
        csv=reports | {"convergence": _convergence_report(spark, [micro_clusters])},
    )
    return assigned_df.select("master_id", "recency", "tenure", "branch", "cluster")
