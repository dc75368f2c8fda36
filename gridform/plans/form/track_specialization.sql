-- job: track_specialization
-- uses: current_results, real_races
SELECT season, round_number, driver, circuit_name,
    row_number() OVER visits::INT AS visit_number,
    avg(place) OVER (PARTITION BY driver, circuit_name) AS circuit_mean_finish,
    avg(place) OVER (visits ROWS 21 PRECEDING) - circuit_mean_finish
        AS track_specialization_index_l22
FROM current_results
JOIN real_races USING (season, round_number)
WINDOW visits AS (PARTITION BY driver, circuit_name ORDER BY season, round_number)
