-- job: build_race_history
-- uses: real_races, current_results, current_qualifying, lap_summary
SELECT season, round_number, driver, race_id, circuit_name,
    r.driver_number AS driver_id,
    r.team_name AS constructor,
    CASE WHEN team IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY team NULLS LAST) END
        AS constructor_id,
    r.place AS finish_position,
    status,
    q.place AS grid_position,
    least(q1, q2, q3) AS qualifying_time,
    fastest_lap_time,
    pit_stop_duration
FROM current_results r
JOIN real_races USING (season, round_number)
JOIN (SELECT DISTINCT season, round_number FROM current_qualifying) USING (season, round_number)
LEFT JOIN current_qualifying q USING (season, round_number, driver)
LEFT JOIN lap_summary USING (season, round_number, driver)
WHERE season BETWEEN 2022 AND (FROM last_season)
