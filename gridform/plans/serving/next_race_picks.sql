-- job: next_race_picks
-- uses: entrant_picks
-- last season: 9999
SELECT race_id, pick_number, driver_id, win_probability,
    'Predictions for the ' || race_id[:4] || ' ' || circuit_name AS title,
    pick_number || '. ' || driver_name || ' (Driver ID: ' || driver_id || ') — Win Probability: '
        || printf('%.3f', win_probability) AS pick_line
FROM entrant_picks
WHERE source = 'qualifying' AND pick_number IS NOT NULL
