-- job: forecast_class_report
-- uses: settled_forecasts
WITH classes AS (
    SELECT model_name, class,
        count(*) FILTER (is_podium = class) AS actual,
        count(*) FILTER (is_podium = class AND predicted = class) AS correct,
        coalesce(correct / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
        coalesce(correct / nullif(actual, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        avg((is_podium = predicted)::INT) AS accuracy
    FROM (
        SELECT *, (probability >= 0.5)::INT AS predicted, unnest([0, 1]) AS class
        FROM settled_forecasts
    )
    GROUP BY model_name, class
)
SELECT model_name, class::TEXT AS report_line, p AS precision_value, r AS recall_value, f AS fscore,
    actual AS support, accuracy
FROM classes
UNION ALL
SELECT model_name, 'macro', avg(p), avg(r), avg(f), sum(actual)::BIGINT, accuracy
FROM classes GROUP BY ALL
UNION ALL
SELECT model_name, 'weighted', weighted_avg(p, actual), weighted_avg(r, actual),
    weighted_avg(f, actual), sum(actual)::BIGINT, accuracy
FROM classes GROUP BY ALL
