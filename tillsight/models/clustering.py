"""K-means and hierarchical clustering of the array column `features`.

Both first use Spark to reduce the points to a few hundred weighted micro-clusters. K-means uses these only to
choose initial centres, which Spark then refines over all points, sharing each pass across every k; MLlib
supports neither restarts nor fitting several k at once. Hierarchical clustering uses them as dendrogram leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from tillsight.functions.numbers import constant_array
from tillsight.operators.matrices import make_batch_udf, collect_matrix, sum_over_rows
from tillsight.operators.sampling import sample_rows
from tillsight.runtime import cached

MICRO_CLUSTERS = 512
MICRO_PASSES = 3
MAX_PASSES = 50

_RESTARTS = 10

# Lance-Williams (1967) updates: the distance from a merged cluster to the others, given both children's distances
# to them and to each other, and all cluster sizes. Ward linkage uses squared distances.
_LINKAGES = {
    "ward": lambda a, b, ab, na, nb, n: ((na + n) * a + (nb + n) * b - n * ab)
    / (na + nb + n),
    "average": lambda a, b, ab, na, nb, n: (na * a + nb * b) / (na + nb),
    "complete": lambda a, b, ab, na, nb, n: np.maximum(a, b),
}


class ClusteringResult(NamedTuple):
    """Cluster means, cluster sizes and total cost after assigning each point to the nearest of the `centres`.

    `converged` is false if the pass limit was reached while the cost reduction still exceeded the tolerance.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float
    passes: int = 0
    converged: bool = True


class Merge(NamedTuple):
    """One merge in a dendrogram. Micro-clusters take the first node IDs, and each merge takes the next one."""

    node: int
    left: int
    right: int
    size: int
    height: float


def _relative_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect the nearest centre."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _compute_cluster_stats(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the total weight, cost and coordinate sums of the points assigned to each centre."""
    nearest = _relative_squared_distances(points, centres).argmin(axis=1)
    columns = [
        np.ones(len(points)),
        ((points - centres[nearest]) ** 2).sum(axis=1),
        *points.T,
    ]
    return np.column_stack(
        [np.bincount(nearest, weights * column, len(centres)) for column in columns]
    )


def _build_clustering_result(
    centres: np.ndarray, stats: np.ndarray
) -> ClusteringResult:
    sizes = stats[:, :1]
    means = np.divide(stats[:, 2:], sizes, out=centres.copy(), where=sizes > 0)
    return ClusteringResult(centres, means, sizes.ravel(), float(stats[:, 1].sum()))


def _run_lloyd(
    aggregate: Callable[[list[np.ndarray]], list[np.ndarray]],
    initial_centres: Sequence[np.ndarray],
    tolerance: float,
    passes: int,
) -> list[ClusteringResult]:
    """Run Lloyd's algorithm on each set of centres until its relative cost reduction is within `tolerance`."""
    results = [None] * len(initial_centres)
    active = dict(enumerate(initial_centres))
    for iteration in range(1, passes + 1):
        for (index, centres), stats in zip(
            list(active.items()), aggregate(list(active.values()))
        ):
            result = _build_clustering_result(centres, stats)
            cost_reduction = result.sizes @ ((result.means - centres) ** 2).sum(axis=1)
            converged = bool(cost_reduction <= tolerance * result.cost + 1e-20)
            results[index], active[index] = (
                result._replace(passes=iteration, converged=converged),
                result.means,
            )
            if converged:
                del active[index]
        if not active:
            break
    return results


def _make_spark_aggregator(
    points: DataFrame,
) -> Callable[[list[np.ndarray]], list[np.ndarray]]:
    def aggregate(centre_sets: list[np.ndarray]) -> list[np.ndarray]:
        totals = sum_over_rows(
            points,
            lambda batch: np.vstack(
                [_compute_cluster_stats(batch, 1.0, centres) for centres in centre_sets]
            ),
        )
        end_offsets = np.cumsum([len(centres) for centres in centre_sets])
        return np.split(totals.reshape(end_offsets[-1], -1), end_offsets[:-1])

    return aggregate


def fit_micro_clusters(
    points: DataFrame, seed: int, size: int = MICRO_CLUSTERS, passes: int = MICRO_PASSES
) -> ClusteringResult:
    """Reduce the points to at most `size` micro-clusters, or one per distinct point if there are fewer."""
    initial_centres = collect_matrix(
        sample_rows(points.select("features").distinct(), ["features"], size, seed),
        "features",
    )
    if not len(initial_centres):
        raise ValueError("There are no points to cluster.")
    (result,) = _run_lloyd(
        _make_spark_aggregator(points.select("features")),
        [initial_centres],
        tolerance=0.01,
        passes=passes,
    )
    non_empty = result.sizes > 0
    return result._replace(
        centres=result.centres[non_empty],
        means=result.means[non_empty],
        sizes=result.sizes[non_empty],
    )


def kmeans(
    points: DataFrame,
    cluster_counts: Sequence[int],
    seed: int,
    tolerance: float = 1e-4,
    max_passes: int = MAX_PASSES,
    num_micro_clusters: int = MICRO_CLUSTERS,
    micro_passes: int = MICRO_PASSES,
) -> list[ClusteringResult]:
    """Fit k-means on all points for each cluster count, initialised from `num_micro_clusters` micro-clusters."""
    with cached(points.select("features")) as features_df:
        micro_clusters = fit_micro_clusters(
            features_df, seed, num_micro_clusters, micro_passes
        )
        initial_centres = [
            _init_centres(micro_clusters, k, np.random.default_rng([seed, k]))
            for k in cluster_counts
        ]
        return _run_lloyd(
            _make_spark_aggregator(features_df), initial_centres, tolerance, max_passes
        )


def _init_centres(
    micro_clusters: ClusteringResult, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centres from the best of several k-means++ runs on the micro-clusters."""
    points = micro_clusters.means
    weights = micro_clusters.sizes
    if len(points) <= k:
        return points
    initial_centres = []
    for _ in range(_RESTARTS):
        chosen = []
        sampling_weights = weights
        min_sq_distances = np.inf
        for _ in range(k):
            chosen.append(
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            )
            min_sq_distances = np.minimum(
                min_sq_distances, ((points - points[chosen[-1]]) ** 2).sum(axis=1)
            )
            sampling_weights = weights * min_sq_distances
        initial_centres.append(points[chosen])
    runs = _run_lloyd(
        lambda centre_sets: [
            _compute_cluster_stats(points, weights, centres) for centres in centre_sets
        ],
        initial_centres,
        1e-4,
        MAX_PASSES,
    )
    return min(runs, key=lambda run: run.cost).means


def nearest_centre(clustering: ClusteringResult) -> Column:
    """Return the zero-based index of each point's nearest centre."""
    centres = clustering.centres
    nearest_udf = make_batch_udf(
        lambda batch: _relative_squared_distances(batch, centres)
        .argmin(axis=1)
        .astype(np.int32),
        "int",
    )
    return nearest_udf("features")


def find_elbow(cluster_counts: Sequence[int], costs: Sequence[float]) -> int:
    """Return the first cluster count whose cost lies furthest below the line between the first and last cost."""
    line = np.interp(
        cluster_counts, [cluster_counts[0], cluster_counts[-1]], [costs[0], costs[-1]]
    )
    return cluster_counts[int(np.argmax(line - costs))]


def merge_tree(micro_clusters: ClusteringResult, linkage: str = "ward") -> list[Merge]:
    """Build a dendrogram by agglomerative clustering with `ward`, `average` or `complete` linkage."""
    update_distances = _LINKAGES[linkage]
    sizes = micro_clusters.sizes.copy()
    nodes = list(range(len(micro_clusters.sizes)))
    distances = np.linalg.norm(
        micro_clusters.means[:, None] - micro_clusters.means, axis=2
    )
    if linkage == "ward":
        distances = (
            2 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes) * distances**2
        )
    np.fill_diagonal(distances, np.inf)
    merges = []
    for node in range(len(nodes), 2 * len(nodes) - 1):
        a, b = np.unravel_index(distances.argmin(), distances.shape)
        height = float(
            np.sqrt(distances[a, b]) if linkage == "ward" else distances[a, b]
        )
        merges.append(
            Merge(node, nodes[a], nodes[b], round(sizes[a] + sizes[b]), height)
        )
        distances[a] = distances[:, a] = update_distances(
            distances[a], distances[b], distances[a, b], sizes[a], sizes[b], sizes
        )
        distances[b] = distances[:, b] = distances[a, a] = np.inf
        nodes[a], sizes[a] = node, sizes[a] + sizes[b]
    return merges


def cut_tree(
    merges: Sequence[Merge], num_clusters: int
) -> tuple[Column, dict[int, int]]:
    """Cut into `num_clusters` clusters, returning one-based labels per micro-cluster and a root-to-label map."""
    roots = np.arange(len(merges) + 1)
    for merge in merges[: max(len(roots) - num_clusters, 0)]:
        roots[np.isin(roots, [merge.left, merge.right])] = merge.node
    label_by_root = {
        root: label for label, root in enumerate(sorted(set(roots.tolist())), start=1)
    }
    return (
        constant_array([label_by_root[root] for root in roots.tolist()], "int"),
        label_by_root,
    )
