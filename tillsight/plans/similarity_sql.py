"""DuckDB reference queries for the nearest-neighbour jobs, using brute-force pairwise distances."""

from collections.abc import Iterable

from tillsight.plans.preparation_sql import DIAGNOSED, standardized, unit_scaled
from tillsight.sources.schemas import PATIENT_MEASURES


def _feature_vectors_sql(
    table: str, key: str, label: str, features: Iterable[str]
) -> str:
    return f"SELECT {key} AS id, {label} AS label, [{', '.join(features)}]::DOUBLE[] AS point FROM {table}"


def _nearest_neighbors_sql(
    vectors_query: str,
    join_condition: str,
    k: int,
    distance: str = "list_distance(q.point, p.point)",
) -> str:
    return f"""
    WITH points AS MATERIALIZED ({vectors_query})
    SELECT q.id, p.id AS other, p.label AS other_label, {distance} AS d,
        row_number() OVER (PARTITION BY q.id ORDER BY round(d, 9), p.id) AS place
    FROM points q JOIN points p ON {join_condition} QUALIFY place <= {k}"""


_UNLABELLED_TO_LABELLED = "q.label IS NULL AND p.label IS NOT NULL"
_SCALED_PATIENTS = _feature_vectors_sql(
    "patients",
    "patient_id",
    "outcome",
    (standardized(m, DIAGNOSED) for m in PATIENT_MEASURES),
)

LOCAL_OUTLIER_FACTOR = f"""
WITH edges AS MATERIALIZED ({_nearest_neighbors_sql(_feature_vectors_sql("patients", "patient_id", "0", PATIENT_MEASURES), "q.id != p.id", 20)}),
densities AS (
    SELECT id, 1 / (1e-10 + avg(greatest(radius, d))) AS density
    FROM edges JOIN (SELECT id AS other, arg_max(d, place) AS radius FROM edges GROUP BY id) USING (other)
    GROUP BY id),
scores AS (
    SELECT e.id AS patient_id, -avg(o.density) / max(own.density) AS score
    FROM edges e JOIN densities o ON o.id = other JOIN densities own ON own.id = e.id GROUP BY e.id)
SELECT *, round(score, 9) < (SELECT round(score, 9) FROM scores ORDER BY 1 LIMIT 1 OFFSET 3) AS is_outlier
FROM scores"""

KNN_CLASSIFIER = f"""
SELECT id AS patient_id, list(other ORDER BY place) AS neighbor_ids, arg_max(d, place) AS last_distance,
    avg(other_label) AS probability,
    coalesce(avg(other_label) FILTER (d = 0), sum(other_label / nullif(d, 0)) / sum(1 / nullif(d, 0)))
        AS weighted_probability,
    (probability > 0.5)::INT AS prediction
FROM ({_nearest_neighbors_sql(_SCALED_PATIENTS, _UNLABELLED_TO_LABELLED, 5)}) GROUP BY id"""

_PATIENTS_WITH_FOLDS = f"""
SELECT *, 5 * (row_number() OVER (PARTITION BY label ORDER BY id) - 1) // count(*) OVER (PARTITION BY label) AS fold
FROM ({_SCALED_PATIENTS}) WHERE label IS NOT NULL"""

KNN_GRID_SEARCH = f"""
WITH votes AS (
    SELECT id, k, (avg(other_label) > 0.5)::INT AS prediction
    FROM ({_nearest_neighbors_sql(_PATIENTS_WITH_FOLDS, "q.fold != p.fold", 49)}) JOIN range(2, 50) sizes(k) ON place <= k
    GROUP BY ALL),
folds AS (
    SELECT k, avg((prediction = label)::INT) AS share FROM votes JOIN ({_PATIENTS_WITH_FOLDS}) USING (id)
    GROUP BY k, fold)
SELECT k::INT AS k, avg(share) AS accuracy, row_number() OVER (ORDER BY round(accuracy, 9) DESC, k) = 1 AS is_best
FROM folds GROUP BY k"""

_PASSENGERS = f"""
SELECT passenger_id AS id, age AS label,
    [{", ".join(map(unit_scaled, ["survived", "pclass", "sib_sp", "parch", "fare"]))}]
        || [(sex = level)::DOUBLE FOR level IN sexes[2:]]
        || [(embarked IS NOT DISTINCT FROM level)::DOUBLE FOR level IN ports[2:]] AS point
FROM passengers, (
    SELECT list_sort(list_distinct(list(sex))) AS sexes, list_sort(list_distinct(list(embarked))) AS ports
    FROM passengers)"""
_NULL_AWARE_DISTANCE = (
    "sqrt(list_avg([(pair[1] - pair[2]) ** 2 FOR pair IN list_zip(q.point, p.point)]))"
)

KNN_IMPUTATION = f"""
SELECT passenger_id, age, FALSE AS imputed FROM passengers WHERE age IS NOT NULL
UNION ALL
SELECT id, avg(other_label), TRUE
FROM ({_nearest_neighbors_sql(_PASSENGERS, _UNLABELLED_TO_LABELLED, 5, _NULL_AWARE_DISTANCE)}) GROUP BY id"""

_COMPARISON_FEATURES = ("living_area", "overall_qual", "year_built", "garage_area")
_HOUSES = _feature_vectors_sql(
    f"houses WHERE {' + '.join(_COMPARISON_FEATURES)} IS NOT NULL",
    "house_id",
    "sale_price",
    (
        standardized(feature, "sale_price IS NOT NULL")
        for feature in _COMPARISON_FEATURES
    ),
)

HOUSE_COMPARABLES = f"""
SELECT id AS house_id, list(other ORDER BY place) AS comparable_ids, avg(other_label) AS estimated_price
FROM ({_nearest_neighbors_sql(_HOUSES, _UNLABELLED_TO_LABELLED, 5)}) GROUP BY id"""
