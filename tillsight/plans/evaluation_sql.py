"""DuckDB reference queries for the evaluation jobs."""

REGRESSION_METRICS = """
SELECT count(*) AS row_count, avg(error) AS mean_error, avg(error * error) AS mse, sqrt(mse) AS rmse,
    avg(abs(error)) AS mae, 1 - mse / nullif(var_pop(sale_price), 0) AS r2
FROM (SELECT sale_price, sale_price - (275 + 90 * living_area) AS error FROM houses) WHERE error IS NOT NULL"""

CLASSIFICATION_REPORT = """
WITH classes AS (
    SELECT class::VARCHAR AS scope, count(*) FILTER (outcome = class) AS support,
        count(*) FILTER (guess = class) AS predicted, count(*) FILTER (outcome = class AND guess = class) AS correct,
        correct / greatest(predicted, 1) AS "precision", correct / greatest(support, 1) AS recall,
        2 * correct / greatest(support + predicted, 1) AS f1, avg((outcome = guess)::INT) AS accuracy
    FROM (SELECT outcome, (glucose >= 140)::INT AS guess FROM patients WHERE outcome IS NOT NULL), range(2) r(class)
    GROUP BY class)
SELECT * FROM classes
UNION ALL
SELECT mean, sum(support)::BIGINT, sum(predicted)::BIGINT, sum(correct)::BIGINT, weighted_avg("precision", weight),
    weighted_avg(recall, weight), weighted_avg(f1, weight), max(accuracy)
FROM (SELECT *, unnest(['macro', 'weighted']) AS mean, unnest([1, support]) AS weight FROM classes) GROUP BY mean"""

ROC_CURVE = """
WITH scored AS (SELECT outcome, round(glucose * bmi, 2) AS score FROM patients WHERE outcome IS NOT NULL)
SELECT threshold, count(*) FILTER (outcome = 1 AND score >= threshold) AS true_positives,
    count(*) FILTER (outcome = 0 AND score >= threshold) AS false_positives,
    true_positives / nullif(sum(outcome), 0) AS tpr, false_positives / nullif(sum(1 - outcome), 0) AS fpr,
    (SELECT avg((sign(p.score - n.score) + 1) / 2) FROM scored p JOIN scored n ON p.outcome > n.outcome) AS auc
FROM scored, (SELECT DISTINCT score AS threshold FROM scored) GROUP BY threshold"""
