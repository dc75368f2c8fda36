SELECT model_name, season, round_number, driver, probability
FROM forecasts
QUALIFY probability BETWEEN 0 AND 1 AND row_number() OVER (
    PARTITION BY model_name, season, round_number, driver ORDER BY row_id DESC
) = 1
