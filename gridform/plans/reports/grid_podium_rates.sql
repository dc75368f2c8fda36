-- job: grid_podium_rates
-- uses: current_results, current_qualifying, real_races
SELECT circuit_name, q.place AS grid_position,
    count(*) AS starts,
    count(*) FILTER (r.place = 1) AS wins,
    count(*) FILTER (is_podium = 1) AS podiums,
    podiums / starts AS podium_rate,
    avg(q.place::BIGINT - r.place) AS mean_places_gained
FROM current_results r
JOIN current_qualifying q USING (season, round_number, driver)
JOIN real_races USING (season, round_number)
WHERE q.place IS NOT NULL
GROUP BY circuit_name, q.place
