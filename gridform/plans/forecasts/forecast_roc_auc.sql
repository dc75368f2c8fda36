-- job: forecast_roc_auc
-- uses: settled_forecasts
SELECT model_name, period,
    count(*) FILTER (is_podium = 1) AS positives,
    count(*) FILTER (is_podium = 0) AS negatives,
    (sum(is_podium * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS roc_auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM (SELECT *, unnest([season::TEXT, 'all']) AS period FROM settled_forecasts)
    WINDOW rising AS (PARTITION BY model_name, period ORDER BY probability)
)
GROUP BY model_name, period
