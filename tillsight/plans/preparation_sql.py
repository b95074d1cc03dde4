"""DuckDB SQL for the expected results of the data preparation jobs."""

from tillsight.plans.profiles_sql import SUBSCRIBER_CATEGORIES, unpivot_sql
from tillsight.plans.retail_sql import cap_outliers_sql, quantile_bucket_sql
from tillsight.sources.schemas import (
    HOUSE_MEASURES,
    HOUSE_CATEGORIES,
    PATIENT_MEASURES,
    SUBSCRIBER_ADD_ONS,
)

DIAGNOSED = "outcome IS NOT NULL"

_ZERO_AS_MISSING_COLUMNS = (
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
)
_SCOUT_IDS = ("task_response_id", "match_id", "evaluator_id", "player_id")


def standardized(value: str, fit_condition: str = "TRUE") -> str:
    """Return SQL for the z-score, using the population standard deviation, or 1 if that is 0."""
    mean, stddev = (
        f"{agg_func}({value}) FILTER ({fit_condition}) OVER ()"
        for agg_func in ("avg", "stddev_pop")
    )
    return f"(({value}) - {mean}) / coalesce(nullif({stddev}, 0), 1)"


def unit_scaled(value: str) -> str:
    """Return SQL that min-max scales `value` to [0, 1]."""
    min_expr = f"min({value}) OVER ()"
    max_expr = f"max({value}) OVER ()"
    return f"({value} - {min_expr}) / coalesce(nullif({max_expr} - {min_expr}, 0), 1)"


def _mode_sql(table: str, column: str) -> str:
    return f"(SELECT {column} FROM {table} GROUP BY ALL ORDER BY count({column}) DESC, {column} LIMIT 1)"


def _collapse_rare_sql(column: str) -> str:
    is_rare = f"{column} IS NOT NULL AND 100 * count(*) OVER (PARTITION BY {column}) < count(*) OVER ()"
    return f"IF({is_rare}, 'Rare', {column})"


PASSENGER_FEATURES = rf"""
WITH described AS (
    SELECT passenger_id, pclass, sex, cabin IS NOT NULL AS has_cabin,
        {cap_outliers_sql("length(full_name)", 0.25, 0.75)} AS name_length, len(split(full_name, ' '))::INT AS name_words,
        len(regexp_extract_all(full_name, '(^|\s)Dr'))::INT AS name_dr,
        nullif(regexp_extract(full_name, ' ([A-Za-z]+)\.', 1), '') AS title, sib_sp + parch + 1 AS family_size,
        {cap_outliers_sql("age", 0.25, 0.75)} AS known_age, {cap_outliers_sql("fare", 0.25, 0.75)} AS fare,
        coalesce(embarked, {_mode_sql("passengers", "embarked")}) AS embarked
    FROM passengers),
filled AS (
    SELECT *, coalesce(known_age, median(known_age) FILTER (title IS NOT NULL) OVER (PARTITION BY title)) AS age
    FROM described)
SELECT passenger_id, has_cabin, name_length, name_words, name_dr, {_collapse_rare_sql("title")} AS title, family_size,
    family_size = 1 AS is_alone, age, fare, age * pclass AS age_class,
    CASE WHEN age >= 56 THEN 'senior' WHEN age >= 18 THEN 'mature' WHEN age < 18 THEN 'young' END AS age_cat,
    CASE WHEN age >= 50 THEN 'senior' WHEN age > 21 THEN 'mature' WHEN age <= 21 THEN 'young' END || sex AS sex_cat,
    embarked, {standardized("age")} AS age_z, {standardized("fare")} AS fare_z
FROM filled"""

CLINICAL_FEATURES = f"""
WITH filled AS (
    SELECT * REPLACE ({", ".join(f"IF({c} = 0, median(nullif({c}, 0)) OVER (), {c}) AS {c}" for c in _ZERO_AS_MISSING_COLUMNS)})
    FROM patients),
cleaned AS (SELECT patient_id, {", ".join(f"{cap_outliers_sql(c, 0.05, 0.95)} AS {c}" for c in PATIENT_MEASURES)} FROM filled)
SELECT patient_id, {", ".join(_ZERO_AS_MISSING_COLUMNS)}, pedigree,
    CASE WHEN age < 21 THEN NULL WHEN age < 50 THEN 'mature' ELSE 'senior' END AS age_cat,
    CASE WHEN bmi <= 0 THEN NULL WHEN bmi <= 18.5 THEN 'Underweight' WHEN bmi <= 24.9 THEN 'Healthy'
        WHEN bmi <= 29.9 THEN 'Overweight' WHEN bmi <= 100 THEN 'Obese' END AS bmi_cat,
    CASE WHEN glucose <= 0 THEN NULL WHEN glucose <= 140 THEN 'Normal' WHEN glucose <= 200 THEN 'Prediabetes'
        WHEN glucose <= 300 THEN 'Diabetes' END AS glucose_cat,
    CASE WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 25 THEN 'healthy' WHEN bmi < 30 THEN 'overweight'
        ELSE 'obese' END || age_cat AS age_bmi,
    CASE WHEN glucose < 70 THEN 'low' WHEN glucose < 100 THEN 'normal' WHEN glucose <= 125 THEN 'hidden'
        ELSE 'high' END || age_cat AS age_glucose,
    IF(insulin >= 16 AND insulin <= 166, 'Normal', 'Abnormal') AS insulin_score,
    {standardized("glucose * insulin")} AS glucose_insulin_z,
    {standardized("glucose * pregnancies")} AS glucose_pregnancies_z
FROM cleaned"""

CLINICAL_MODEL_FEATURES = f"""
SELECT patient_id,
    CASE WHEN glucose <= -1 THEN NULL WHEN glucose <= 139 THEN 'normal' WHEN glucose <= 200 THEN 'prediabetes'
        END AS glucose_cat,
    CASE WHEN bmi <= -1 THEN NULL WHEN bmi <= 18.5 THEN 'underweight' WHEN bmi <= 24.9 THEN 'healthy'
        WHEN bmi <= 29.9 THEN 'overweight' WHEN bmi <= 100 THEN 'obese' END AS bmi_range,
    CASE WHEN blood_pressure <= -1 THEN NULL WHEN blood_pressure <= 79 THEN 'normal'
        WHEN blood_pressure <= 89 THEN 'hs1' WHEN blood_pressure <= 123 THEN 'hs2' END AS pressure_cat,
    CASE WHEN age < 35 THEN 'young' WHEN age > 55 THEN 'old' ELSE 'middleage' END AS age_cat,
    {", ".join(f"{standardized(measure, DIAGNOSED)} AS {measure}_z" for measure in PATIENT_MEASURES)}
FROM (SELECT * REPLACE ({cap_outliers_sql("insulin", 0.25, 0.75, DIAGNOSED)} AS insulin) FROM patients)"""

CLINICAL_HIDDEN_GAPS = f"""
SELECT * REPLACE (
    {", ".join(f"IF(min({c}) OVER () = 0, nullif({c}, 0), {c}) AS {c}" for c in PATIENT_MEASURES[1:])})
FROM patients"""

_INDICATOR_VALUES = unpivot_sql(
    "subscribers",
    (column for column in SUBSCRIBER_CATEGORIES if column != "contract"),
    "VARCHAR",
    "subscriber_id",
)
_CHURN_NUMBERS = (
    "tenure",
    "monthly_charges",
    "total",
    "payment_ratio",
    "tenure_square",
    "service_share",
    "charge_per_service",
)

CHURN_FEATURES = rf"""
WITH repaired AS (
    SELECT *,
        IF(regexp_full_match(total_charges, ' *[+-]?\d+(\.\d+)? *'), try_cast(total_charges AS DOUBLE), 0) AS total,
        len([x FOR x IN [phone_service, {", ".join(SUBSCRIBER_ADD_ONS)}] IF x = 'Yes']) AS s,
        (total + monthly_charges) / nullif((tenure + 1) * monthly_charges, 0) AS ratio
    FROM subscribers),
numbers AS (
    SELECT *, {cap_outliers_sql("ratio", 0.05, 0.95)} AS payment_ratio, tenure ** 2 AS tenure_square, s / 7 AS service_share,
        monthly_charges / greatest(s, 1) AS charge_per_service
    FROM repaired),
flags AS (
    SELECT subscriber_id, column_name || '=' || level AS flag
    FROM (SELECT *, IF(value IN ('No internet service', 'No phone service'), 'No', value) AS level
        FROM ({_INDICATOR_VALUES}))
    QUALIFY level > min(level) OVER (PARTITION BY column_name))
SELECT subscriber_id, (contract = 'Month-to-month')::INT AS short_term,
    {", ".join(f"{unit_scaled(column)} AS {column}" for column in _CHURN_NUMBERS)},
    coalesce(indicators, []) AS indicators, CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churned
FROM numbers LEFT JOIN (SELECT subscriber_id, list(flag ORDER BY flag) AS indicators FROM flags GROUP BY ALL)
    USING (subscriber_id)"""

SUBSCRIBER_LABEL_CODES = "SELECT subscriber_id, {} FROM subscribers".format(
    ", ".join(
        f"IF({column} IS NULL, NULL, dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1)::INT AS {column}"
        for column in (*SUBSCRIBER_CATEGORIES, "churn")
        if column != "senior_citizen"
    )
)

_TEXT_FILLS = {column: _mode_sql("houses", column) for column in HOUSE_CATEGORIES}
_TEXT_FILLS |= dict.fromkeys(["alley", "fence", "bsmt_qual", "garage_type"], "'No'")

HOUSE_CLEANING = f"""
SELECT house_id, {", ".join(f"{_collapse_rare_sql(column)} AS {column}" for column in HOUSE_CATEGORIES)},
    {", ".join(f"coalesce({column}, median({column}) OVER ()) AS {column}" for column in HOUSE_MEASURES)},
    sale_price
FROM (
    SELECT house_id, {", ".join(f"coalesce({column}, {fill_value}) AS {column}" for column, fill_value in _TEXT_FILLS.items())},
        {", ".join(f"{cap_outliers_sql(column, 0.1, 0.9)} AS {column}" for column in HOUSE_MEASURES)}, sale_price
    FROM houses)"""

HOUSE_FEATURES = f"""
SELECT house_id, floor1_area * living_area AS floor1_living, garage_area * living_area AS garage_living,
    overall_qual + overall_cond AS total_qual, overall_qual * overall_cond AS overall_grade,
    floor1_area + floor2_area AS floor_area, bsmt_fin1 + bsmt_fin2 AS bsmt_finished,
    open_porch + enclosed_porch + screen_porch + season_porch + deck_area AS porch_area,
    floor_area + bsmt_area AS house_area, living_area + bsmt_area AS total_feet,
    living_area / nullif(lot_area, 0) AS lot_ratio, house_area / nullif(lot_area, 0) AS area_ratio,
    garage_area / nullif(lot_area, 0) AS garage_ratio, veneer_area / nullif(house_area, 0) AS veneer_ratio,
    lot_area - floor1_area - garage_area - porch_area - deck_area AS free_area,
    year_remod - year_built AS restoration, year_sold - year_built AS house_age,
    year_sold - year_remod AS restoration_age, garage_year - year_built AS garage_age,
    abs(garage_year - year_remod) AS garage_restoration, year_sold - garage_year AS garage_sold
FROM ({HOUSE_CLEANING})"""

CATEGORY_ENCODING = f"""
WITH texts AS ({unpivot_sql("houses", HOUSE_CATEGORIES, "VARCHAR", "house_id")}),
known AS (
    SELECT * FROM texts JOIN (
        SELECT column_name, list_sort(list_distinct(list(value))) AS levels FROM texts GROUP BY ALL)
        USING (column_name))
SELECT house_id, column_name AS feature, (value = levels[2])::INT AS value FROM known WHERE len(levels) = 2
UNION ALL
SELECT house_id, column_name || '_' || coalesce(level, 'nan'), (value IS NOT DISTINCT FROM level)::INT
FROM known, unnest(list_append(levels[2:], NULL)) u(level) WHERE len(levels) BETWEEN 3 AND 10"""

FEATURE_SCALING = " UNION ALL ".join(
    f"""SELECT passenger_id, '{column}' AS column_name, {standardized(column)} AS standard,
        ({column} - median({column}) OVER ())
            / coalesce(nullif(quantile_cont({column}, 0.75) OVER () - quantile_cont({column}, 0.25) OVER (), 0), 1) AS robust,
        {unit_scaled(column)} AS min_max, 1 + {quantile_bucket_sql(column, 5)} AS quintile
    FROM passengers"""
    for column in ("age", "fare")
)

PASSENGER_SIMPLE_FILLS = f"""
SELECT passenger_id, coalesce(age, avg(age) OVER ()) AS age, coalesce(fare, avg(fare) OVER ()) AS fare,
    coalesce(embarked, {_mode_sql("passengers", "embarked")}) AS embarked
FROM passengers"""

PASSENGER_GROUP_FILLS = """
SELECT passenger_id, sex, coalesce(age, avg(age) OVER (PARTITION BY sex)) AS age FROM passengers"""

OUTLIER_REMOVAL = f"""
SELECT passenger_id, age, fare FROM passengers
QUALIFY round({cap_outliers_sql("age", 0.25, 0.75)}, 9) IS NOT DISTINCT FROM round(age, 9)
    AND round({cap_outliers_sql("fare", 0.25, 0.75)}, 9) IS NOT DISTINCT FROM round(fare, 9)"""

SCOUTING_INGEST = rf"""
SELECT line_id, file_kind, status,
    {", ".join(f"try_cast(good[{position}] AS BIGINT) AS {name}" for position, name in enumerate(_SCOUT_IDS, start=1))},
    try_cast(good[5] AS BIGINT) AS position_id, try_cast(good[6] AS BIGINT) AS attribute_id,
    try_cast(good[7] AS DOUBLE) AS attribute_value, IF(file_kind = 'labels', good[5], NULL) AS potential_label
FROM (
    SELECT *, split(line_text, ';') AS f, [regexp_full_match(x, '[0-9]{{1,18}}') FOR x IN f] AS is_id, CASE
        WHEN f[1] = 'task_response_id' THEN 'header'
        WHEN file_kind = 'attributes' AND len(f) = 7 AND list_bool_and(is_id[:6])
            AND regexp_full_match(f[7], '[0-9]+(\.[0-9]+)?') THEN 'ok'
        WHEN file_kind = 'labels' AND len(f) = 5 AND list_bool_and(is_id[:4])
            AND f[5] IN ('below_average', 'average', 'highlighted') THEN 'ok'
        ELSE 'bad' END AS status, IF(status = 'ok', f, NULL) AS good
    FROM scout_lines)"""

SCOUTING_PLAYER_MATRIX = f"""
WITH parsed AS ({SCOUTING_INGEST})
SELECT player_id, a.position_id, l.potential_label, (l.potential_label = 'highlighted')::INT AS highlighted,
    {", ".join(f"avg(a.attribute_value) FILTER (a.attribute_id = {attr_id}) AS attr_{attr_id}" for attr_id in range(101, 113))}
FROM parsed a JOIN parsed l USING ({", ".join(_SCOUT_IDS)})
WHERE a.position_id != 1 AND l.potential_label != 'below_average' GROUP BY ALL"""

MOVIE_CSV_ROUND_TRIP = (
    "SELECT movie_id, title, genres, overview, vote_average, vote_count FROM movies"
)
