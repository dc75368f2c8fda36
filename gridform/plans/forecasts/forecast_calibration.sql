-- job: forecast_calibration
-- uses: settled_forecasts
SELECT model_name, least(floor(10 * probability), 9)::INT AS band,
    count(*) AS pair_count,
    avg(probability) AS mean_probability,
    avg(is_podium) AS podium_rate,
    avg(-ln(greatest(CASE is_podium WHEN 1 THEN probability ELSE 1 - probability END, 1e-15)))
        AS log_loss
FROM settled_forecasts
GROUP BY ALL
