-- job: stream_forecast_confusion
-- uses: valid_forecasts, current_results
SELECT model_name, season,
    count(*) FILTER (is_podium IS NULL) AS pending,
    count(*) FILTER (probability >= 0.5 AND is_podium = 1) AS true_positives,
    count(*) FILTER (probability >= 0.5 AND is_podium = 0) AS false_positives,
    count(*) FILTER (probability < 0.5 AND is_podium = 1) AS false_negatives,
    count(*) FILTER (probability < 0.5 AND is_podium = 0) AS true_negatives
FROM valid_forecasts
LEFT JOIN current_results USING (season, round_number, driver)
GROUP BY ALL
