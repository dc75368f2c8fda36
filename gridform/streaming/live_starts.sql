-- job: stream_race_qualifying_join
-- uses: current_results, current_qualifying, real_races
SELECT season, round_number, driver, circuit_name, r.place AS finish_position, status,
    q.place AS grid_position, least(q1, q2, q3) AS qualifying_time
FROM current_results r
JOIN real_races USING (season, round_number)
LEFT JOIN current_qualifying q USING (season, round_number, driver)
