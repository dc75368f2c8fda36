-- job: pit_stop_durations
-- uses: current_laps
SELECT l.season, l.round_number, l.driver, l.lap_number,
    row_number() OVER (PARTITION BY l.season, l.round_number, l.driver ORDER BY l.lap_number)::INT
        AS stop_number,
    (least(
        CASE WHEN l.pit_out_time > l.pit_in_time THEN l.pit_out_time END,
        CASE WHEN n.pit_out_time > l.pit_in_time THEN n.pit_out_time END
    ) - l.pit_in_time) / 1e6 AS stop_seconds
FROM current_laps l
LEFT JOIN current_laps n
    ON n.season = l.season AND n.round_number = l.round_number AND n.driver = l.driver
    AND n.lap_number = l.lap_number::BIGINT + 1
WHERE l.pit_in_time IS NOT NULL
