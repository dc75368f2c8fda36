-- uses: checked_sheet_lines, current_qualifying, real_races
-- The entrants by `source`: 'typed' sheets, each uploaded file, and 'qualifying' for coming races.
WITH lines AS (
    SELECT 'typed' AS source, row_id, race_id, driver_id, grid_position, circuit_name,
        CASE WHEN isfinite(qualifying_time) THEN qualifying_time END AS seconds
    FROM entry_sheets
    WHERE driver_id IS NOT NULL AND regexp_full_match(race_id, '[0-9]{4}_[0-9]{1,18}')
    UNION ALL
    SELECT file_id::TEXT, line_number, race_id, driver_id, grid_position, circuit_name,
        qualifying_time
    FROM checked_sheet_lines
    WHERE verdict = 'ok'
    UNION ALL
    SELECT 'qualifying', row_id, race_id, driver_number, place, circuit_name,
        coalesce(q3, q2, q1) / 1e6
    FROM current_qualifying
    JOIN real_races USING (season, round_number)
    WHERE [season, round_number]
        > (SELECT coalesce(max([season, round_number]), []) FROM race_results)
)
SELECT source, race_id, driver_id, circuit_name,
    try_cast(race_id[:4] AS INT) AS race_season,
    try_cast(race_id[6:] AS BIGINT) AS race_number,
    seconds - min(seconds) OVER (PARTITION BY source, race_id) AS qualifying_gap_to_pole,
    grid_position::DOUBLE AS grid_position
FROM lines
QUALIFY row_id = min(row_id) OVER (PARTITION BY source, race_id, driver_id)
