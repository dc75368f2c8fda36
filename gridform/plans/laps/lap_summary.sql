-- job: lap_summary
SELECT season, round_number, driver,
    count(DISTINCT lap_number) AS lap_count,
    min(lap_time) AS fastest_lap_time,
    first(lap_number ORDER BY lap_time, lap_number) FILTER (lap_time IS NOT NULL)
        AS fastest_lap_number,
    min(pit_out_time - pit_in_time) / 1e6 AS pit_stop_duration
FROM laps
WHERE driver IS NOT NULL
GROUP BY ALL
