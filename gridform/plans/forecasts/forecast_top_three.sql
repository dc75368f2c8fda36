-- job: forecast_top_three
-- uses: valid_forecasts, current_results
SELECT model_name, season, round_number,
    row_number() OVER (
        PARTITION BY model_name, season, round_number ORDER BY probability DESC, driver
    )::INT AS forecast_rank,
    driver, probability, team_name, place, is_podium
FROM valid_forecasts
LEFT JOIN current_results USING (season, round_number, driver)
QUALIFY forecast_rank <= 3
