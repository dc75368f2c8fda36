-- job: validate_entry_sheets
WITH parsed AS (
    SELECT *,
        try_cast(regexp_extract(race_id, '^([0-9]{4})_([0-9]{1,18})$', 1) AS INT) AS season,
        try_cast(regexp_extract(race_id, '^([0-9]{4})_([0-9]{1,18})$', 2) AS BIGINT) AS round_number
    FROM entry_sheets
), checked AS (
    SELECT row_id, race_id, driver_id,
        driver_id IS NULL AS no_driver,
        season IS NULL AS bad_race_id,
        season IS NOT NULL AND event_name IS NULL AS unscheduled_race,
        event_name IS NOT NULL AND circuit_name IS DISTINCT FROM event_name AS wrong_circuit,
        NOT EXISTS (FROM model_inputs WHERE feature_name = 'circuit_name_' || circuit_name)
            AS unknown_circuit,
        EXISTS (
            FROM entry_sheets e
            WHERE e.race_id = p.race_id AND e.driver_id = p.driver_id AND e.row_id < p.row_id
        ) AS repeated_entrant,
        grid_position IS NULL OR grid_position < 1 AS bad_grid,
        qualifying_time IS NULL OR NOT isfinite(qualifying_time) OR qualifying_time <= 0 AS bad_time
    FROM parsed p
    LEFT JOIN race_schedule USING (season, round_number)
)
SELECT row_id, problem, race_id, driver_id
FROM checked UNPIVOT (applies FOR problem IN (COLUMNS(* EXCLUDE (row_id, race_id, driver_id))))
WHERE applies
