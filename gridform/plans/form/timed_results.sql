-- uses: current_results, lap_summary
SELECT season, round_number, driver, team, place, status, fastest_lap_time,
    (fastest_lap_time - avg(fastest_lap_time) OVER (PARTITION BY season, round_number, team)) / 1e6
        AS pace_delta
FROM current_results
LEFT JOIN lap_summary USING (season, round_number, driver)
