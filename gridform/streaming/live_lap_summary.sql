-- job: stream_lap_summary
SELECT season, round_number, driver,
    min(lap_time) AS fastest_lap_time,
    min(pit_out_time - pit_in_time) / 1e6 AS pit_stop_duration,
    max(lap_number) AS last_lap_number,
    last(lap_time ORDER BY lap_number, row_id) AS last_lap_time,
    last(ended_at ORDER BY lap_number, row_id) AS last_ended_at
FROM laps
WHERE driver IS NOT NULL
GROUP BY ALL
