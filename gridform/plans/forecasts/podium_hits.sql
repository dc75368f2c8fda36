-- job: podium_hits_per_race
-- uses: settled_forecasts
SELECT model_name, season, round_number,
    count(*) AS entrants,
    count(*) FILTER (is_podium = 1) AS podium_rows,
    count(*) FILTER (is_podium = 1 AND model_rank <= 3) AS hits,
    coalesce(string_agg(driver, ',' ORDER BY driver) FILTER (is_podium = 1 AND model_rank <= 3), '')
        AS hit_drivers
FROM settled_forecasts
GROUP BY ALL
