-- job: session_mismatches
-- uses: current_results, current_qualifying, lap_summary
SELECT season, round_number, driver,
    r.row_id IS NOT NULL AS in_race,
    q.row_id IS NOT NULL AS in_qualifying,
    lap_count IS NOT NULL AS in_laps,
    coalesce(r.driver_number <> q.driver_number, false) AS number_differs,
    coalesce(r.team_name <> q.team_name, false) AS team_differs
FROM current_results r
FULL JOIN current_qualifying q USING (season, round_number, driver)
FULL JOIN lap_summary USING (season, round_number, driver)
WHERE NOT (in_race AND in_qualifying AND in_laps) OR number_differs OR team_differs
