-- job: export_entry_sheets
-- uses: current_qualifying, real_races
SELECT race_id,
    row_number() OVER (PARTITION BY race_id ORDER BY place NULLS LAST, row_id)::INT AS sheet_line,
    driver_number AS driver_id,
    place AS grid_position,
    coalesce(q3, q2, q1) / 1e6 AS qualifying_time,
    circuit_name
FROM current_qualifying
JOIN real_races USING (season, round_number)
