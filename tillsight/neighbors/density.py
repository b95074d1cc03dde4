"""The local outlier factor (Breunig et al., 2000)."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import round_for_comparison
from tillsight.functions.sql_text import aliased_columns, quoted
from tillsight.neighbors.join import with_other_neighbors
from tillsight.operators.joins import join_lookup, compute_salt_counts
from tillsight.runtime import checkpoint


def local_outlier_factors(
    points: DataFrame, key: str, k: int = 20, max_outliers: int = 3
) -> DataFrame:
    """Score each point as the negative ratio of its neighbours' mean density to its own; inliers score near -1.

    `is_outlier` flags at most `max_outliers` points: those scoring strictly below the point at rank `max_outliers + 1`.
    """
    neighbors_df = with_other_neighbors(points, k, key)
    neighbors_df = checkpoint(
        neighbors_df.select(
            key, *aliased_columns(_ids="neighbors.id", _distances="neighbors.distance")
        )
    )
    edges_df = neighbors_df.selectExpr(
        quoted(key), "inline_outer(arrays_zip(_ids, _distances)) AS (_id, distance)"
    )
    k_distances_df = neighbors_df.selectExpr(
        f"{quoted(key)} AS _id", "try_element_at(_distances, -1) AS radius"
    )
    # Both joins use the same edges, so compute the salt counts for skewed neighbour keys only once.
    get_salt_counts = cache(lambda: compute_salt_counts(edges_df, ["_id"]))

    # The epsilon keeps the density finite for duplicate points.
    aggregations = aliased_columns(
        density="1 / (1e-10 + avg(greatest(radius, distance)))",
        _ids="collect_list(_id)",
    )
    densities_df = checkpoint(
        join_lookup(edges_df, k_distances_df, ["_id"], "left", get_salt_counts)
        .groupBy(key)
        .agg(*aggregations)
    )
    density_edges_df = densities_df.selectExpr(
        quoted(key), "density AS own", "explode_outer(_ids) AS _id"
    )
    neighbor_densities_df = join_lookup(
        density_edges_df,
        densities_df.selectExpr(f"{quoted(key)} AS _id", "density"),
        ["_id"],
        "left",
        get_salt_counts,
    )
    scores_df = checkpoint(
        neighbor_densities_df.groupBy(key).agg(
            *aliased_columns(score="-avg(density) / max(own)")
        )
    )

    rounded_score = round_for_comparison("score")
    cutoff = (
        scores_df.select(rounded_score.alias("rounded"))
        .dropna()
        .orderBy("rounded")
        .offset(max_outliers)
        .first()
    )
    return scores_df.withColumn(
        "is_outlier",
        F.coalesce(rounded_score < F.lit(cutoff and cutoff.rounded), F.lit(False)),
    )
