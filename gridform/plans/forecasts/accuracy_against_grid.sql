-- job: podium_accuracy_against_grid
-- uses: settled_forecasts, current_qualifying
SELECT model_name,
    count(*) FILTER (is_podium = 1) AS podium_rows,
    count(*) FILTER (is_podium = 1 AND model_rank <= 3) AS model_hits,
    count(*) FILTER (is_podium = 1 AND grid_rank <= 3) AS grid_hits,
    coalesce(model_hits / nullif(podium_rows, 0), 0) AS model_accuracy,
    coalesce(grid_hits / nullif(podium_rows, 0), 0) AS grid_accuracy
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY model_name, season, round_number ORDER BY place NULLS LAST, driver
    ) AS grid_rank
    FROM settled_forecasts
    LEFT JOIN current_qualifying USING (season, round_number, driver)
)
GROUP BY model_name
