-- job: driver_racecraft
-- uses: current_results, current_qualifying
SELECT season, round_number, driver,
    q.place::BIGINT - r.place AS racecraft_score,
    avg(racecraft_score) OVER (PARTITION BY driver ORDER BY season, round_number ROWS 21 PRECEDING)
        AS avg_racecraft_score_l22
FROM current_results r
LEFT JOIN current_qualifying q USING (season, round_number, driver)
