"""Tests for k-means and hierarchical clustering against single-machine references run on the full dataset."""

import numpy as np
import pandas as pd
import pytest

from tests.support import parse_iso_dates, read_pandas, read_report, collect_sorted_rows
from tillsight.models.clustering import ClusteringResult, find_elbow, kmeans, merge_tree
from tillsight.plans import clusters
from tillsight.sources.schemas import SHOPPER_TOTALS


@pytest.fixture(scope="module")
def points(data_dir) -> pd.DataFrame:
    shoppers = read_pandas(data_dir, "shoppers").set_index("master_id")
    first_date, last_date = (
        parse_iso_dates(shoppers[column])
        for column in ("first_order_date", "last_order_date")
    )
    totals = shoppers[list(SHOPPER_TOTALS)]
    is_valid = (totals >= 0).all(axis=1) & (first_date <= last_date)
    log_features = np.log1p(
        totals.assign(
            recency=(last_date[is_valid].max() - last_date).dt.days + 2,
            tenure=(last_date - first_date).dt.days,
        )[is_valid]
    )
    return (log_features - log_features.min()) / (
        log_features.max() - log_features.min()
    )


def cost(points: pd.DataFrame, labels) -> float:
    return ((points - points.groupby(labels).transform("mean")) ** 2).values.sum()


def best_kmeans_cost(points: pd.DataFrame, k: int) -> float:
    costs = []
    for seed in range(10):
        centroids = points.sample(k, random_state=seed).values
        for _ in range(40):
            labels = np.linalg.norm(points.values[:, None] - centroids, axis=2).argmin(
                axis=1
            )
            centroids = points.groupby(labels).mean().values
        costs.append(cost(points, labels))
    return min(costs)


def ward_costs(points: np.ndarray) -> np.ndarray:
    """Return the within-cluster sum of squares after each merge, always merging the pair that increases it least."""
    centroids = points.copy()
    sizes = np.ones(len(points))
    cost_increases = []
    merge_costs = np.array(
        [((points - point) ** 2).sum(axis=1) / 2 for point in points]
    )
    np.fill_diagonal(merge_costs, np.inf)
    for _ in range(len(points) - 1):
        a, b = np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        cost_increases.append(merge_costs[a, b])
        centroids[a] = np.average(centroids[[a, b]], axis=0, weights=sizes[[a, b]])
        sizes[a], sizes[b] = sizes[a] + sizes[b], 0
        updated_costs = (
            sizes[a]
            * sizes
            / (sizes[a] + sizes)
            * ((centroids - centroids[a]) ** 2).sum(axis=1)
        )
        merge_costs[a] = merge_costs[:, a] = np.where(sizes > 0, updated_costs, np.inf)
        merge_costs[b] = merge_costs[:, b] = merge_costs[a, a] = np.inf
    return np.cumsum(cost_increases)


def make_singleton_clusters(points: np.ndarray) -> ClusteringResult:
    return ClusteringResult(points, points, np.ones(len(points)), 0.0)


def test_kmeans_segments_converge_and_are_deterministic(
    spark, data_dir, points, tmp_path
):
    first_run, second_run = (
        clusters.shopper_kmeans_segments(spark, data_dir, str(tmp_path))
        for _ in range(2)
    )
    assert collect_sorted_rows(first_run) == collect_sorted_rows(second_run)
    actual = first_run.toPandas().set_index("master_id").loc[points.index]
    distances = np.linalg.norm(
        points.values[:, None] - points.groupby(actual.cluster).mean().values, axis=2
    )
    assert set(actual.cluster) == set(range(1, 8)) and first_run.count() == len(points)
    assert (distances.argmin(axis=1) + 1 == actual.cluster).mean() > 0.99
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster - 1]
    )
    assert cost(points, actual.cluster) < 1.03 * best_kmeans_cost(points, 7)
    assert (
        len(read_report(tmp_path / "centres")) == 7
        and read_report(tmp_path / "convergence").converged.all()
    )


def test_kmeans_reports_non_convergence_at_iteration_limit(spark, data_dir, tmp_path):
    clusters.kmeans_elbow(
        spark, data_dir, str(tmp_path), fewest=5, most=6, max_passes=1, summary_size=8
    )
    assert read_report(tmp_path / "convergence").values.tolist() == [
        [5, 1, False],
        [6, 1, False],
    ]


def test_elbow_costs_are_close_to_reference_kmeans(spark, data_dir, points):
    actual = clusters.kmeans_elbow(spark, data_dir).toPandas().set_index("k")
    assert list(actual.index) == list(range(2, 21)) and set(actual.row_count) == {
        len(points)
    }
    assert actual.is_elbow.sum() == 1
    for k in (2, 5, 20):
        assert actual.cost[k] == pytest.approx(best_kmeans_cost(points, k), rel=0.06)


def test_elbow_is_first_point_furthest_below_chord():
    assert find_elbow([2, 3, 4, 5, 6], [100, 50, 30, 25, 20]) == 3


def test_fewer_distinct_points_than_clusters(table):
    (result,) = kmeans(
        table([([0.0],)] * 50 + [([1.0],)], "features array<double>"), [5], seed=1
    )
    assert (sorted(result.sizes), result.cost) == ([1, 50], 0)


@pytest.mark.parametrize(
    ("linkage", "heights"),
    [
        ("complete", [1, 3, 10]),
        ("average", [1, 2.5, 26 / 3]),
        ("ward", [1, (25 / 3) ** 0.5, 1.5**0.5 * 26 / 3]),
    ],
)
def test_merge_heights(linkage, heights):
    merges = merge_tree(
        make_singleton_clusters(np.array([[0.0], [1.0], [3.0], [10.0]])), linkage
    )
    assert [merge.height for merge in merges] == pytest.approx(heights)
    assert [merge[:4] for merge in merges] == [(4, 0, 1, 2), (5, 4, 2, 3), (6, 5, 3, 4)]


def test_hierarchy_is_nested_and_close_to_exact_ward_linkage(
    spark, data_dir, points, tmp_path
):
    actual = (
        clusters.shopper_hierarchical_segments(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("master_id")
    )
    assert set(actual.branch) == set(range(1, 11)) and set(actual.cluster) == set(
        range(1, 6)
    )
    assert actual.groupby("branch").cluster.nunique().max() == 1
    exact_costs = ward_costs(points.values)
    assert (
        cost(points, actual.cluster) < 1.15 * exact_costs[-5]
        and cost(points, actual.branch) < 1.15 * exact_costs[-10]
    )
    tree = read_report(tmp_path / "merge_tree")
    assert len(tree) == 9 and tree["size"].max() == len(points)
