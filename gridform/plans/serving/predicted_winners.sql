-- job: predict_winners
-- uses: entrant_picks
SELECT race_id, driver_id, driver_name, win_probability, pick_number,
    'Predictions for the ' || race_id[:4] || ' ' || circuit_name AS title,
    pick_number || '. ' || driver_name || ' (Driver ID: ' || driver_id || ') — Win Probability: '
        || printf('%.3f', win_probability) AS pick_line
FROM entrant_picks
WHERE source = 'typed'
