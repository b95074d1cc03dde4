"""DuckDB reference query for Gaussian naive Bayes, the only diagnosis model with a closed-form solution."""

from tillsight.plans.profiles_sql import unpivot_sql
from tillsight.sources.schemas import PATIENT_MEASURES

GAUSSIAN_NAIVE_BAYES = f"""
WITH measures AS ({unpivot_sql("patients", PATIENT_MEASURES, "DOUBLE", "patient_id, outcome")}),
known AS (SELECT * FROM measures WHERE outcome IS NOT NULL),
classes AS (
    SELECT outcome AS class, column_name, avg(value) AS mean,
        var_pop(value) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(value) AS v FROM known GROUP BY column_name)) AS v
    FROM known GROUP BY outcome, column_name),
odds AS (
    SELECT patient_id, outcome, (SELECT ln(avg(outcome) / (1 - avg(outcome))) FROM patients)
        + sum((0.5 - class) * (ln(v) + (value - mean) ** 2 / v)) AS log_odds
    FROM measures JOIN classes USING (column_name) GROUP BY patient_id, outcome)
SELECT patient_id, outcome, 1 / (1 + exp(least(-log_odds, 700))) AS probability, (log_odds > 0)::INT AS prediction
FROM odds"""
