-- uses: valid_forecasts, current_results
SELECT f.*, is_podium, row_number() OVER (
    PARTITION BY model_name, season, round_number ORDER BY probability DESC, driver
) AS model_rank
FROM valid_forecasts f
JOIN current_results USING (season, round_number, driver)
