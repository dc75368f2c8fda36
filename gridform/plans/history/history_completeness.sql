-- job: history_completeness
-- uses: race_history
WITH missing AS (
    SELECT season, round_number,
        constructor IS NULL AS constructor,
        finish_position IS NULL AS finish_position,
        status IS NULL AS status,
        grid_position IS NULL AS grid_position,
        qualifying_time IS NULL AS qualifying_time,
        fastest_lap_time IS NULL AS fastest_lap_time,
        pit_stop_duration IS NULL AS pit_stop_duration,
        constructor_id = 0 AS constructor_id
    FROM race_history
)
SELECT season, column_name,
    count(*) AS total_rows,
    count(*) FILTER (is_missing) AS missing_rows,
    missing_rows / total_rows AS missing_share,
    count(DISTINCT round_number) - count(DISTINCT round_number) FILTER (NOT is_missing)
        AS blank_races
FROM missing UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (season, round_number))))
GROUP BY season, column_name
