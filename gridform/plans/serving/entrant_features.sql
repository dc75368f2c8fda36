-- uses: sheet_entrants, form_before_race
WITH unfilled AS (
    SELECT source, race_id, driver_id, COLUMNS('_l5$|_l22$')::DOUBLE, qualifying_gap_to_pole,
        grid_position, circuit_name
    FROM sheet_entrants
    JOIN form_before_race USING (driver_id, race_season, race_number)
)
SELECT source, race_id, driver_id,
    coalesce(
        COLUMNS('_l5$|_l22$|_pole$|^grid_position$'),
        median(COLUMNS('_l5$|_l22$|_pole$|^grid_position$')) OVER (PARTITION BY source, race_id)
    ),
    circuit_name,
    slot AS circuit_slot
FROM unfilled
LEFT JOIN model_inputs ON feature_name = 'circuit_name_' || circuit_name
