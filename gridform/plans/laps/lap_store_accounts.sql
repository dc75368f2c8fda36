-- job: store_laps_by_season
-- uses: current_laps
SELECT season, round_number, delivered_rows, rejected_rows,
    delivered_rows - rejected_rows - coalesce(kept, 0) AS dropped_rows,
    coalesce(kept, 0) AS stored_laps,
    coalesce(drivers, 0) AS stored_drivers,
    stored_seconds
FROM (
    SELECT season, round_number, count(*) AS delivered_rows,
        count(*) - count(driver) AS rejected_rows
    FROM laps GROUP BY ALL
)
LEFT JOIN (
    SELECT season, round_number, count(*) AS kept, count(DISTINCT driver) AS drivers,
        sum(lap_time) / 1e6 AS stored_seconds
    FROM current_laps GROUP BY ALL
) USING (season, round_number)
