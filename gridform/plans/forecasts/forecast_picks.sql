-- job: forecast_picks
-- uses: valid_forecasts
SELECT model_name, season, round_number,
    row_number() OVER (race ORDER BY probability DESC, driver)::INT AS pick_number,
    driver, probability,
    max(probability) OVER race < 0.5 AS is_fallback
FROM valid_forecasts
WINDOW race AS (PARTITION BY model_name, season, round_number)
QUALIFY CASE WHEN is_fallback THEN pick_number <= 3 ELSE probability >= 0.5 END
