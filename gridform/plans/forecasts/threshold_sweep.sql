-- job: threshold_sweep
-- uses: settled_forecasts
SELECT model_name, threshold_percent,
    count(*) FILTER (predicted AND is_podium = 1) AS true_positives,
    count(*) FILTER (predicted AND is_podium = 0) AS false_positives,
    count(*) FILTER (NOT predicted AND is_podium = 1) AS false_negatives,
    count(*) FILTER (NOT predicted AND is_podium = 0) AS true_negatives,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision_value,
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall_value
FROM (
    SELECT *, probability >= threshold_percent / 100 AS predicted
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_percent FROM settled_forecasts)
)
GROUP BY model_name, threshold_percent
