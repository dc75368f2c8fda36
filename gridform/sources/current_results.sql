SELECT *, abbreviation AS driver, coalesce(team_id, team_name) AS team,
    coalesce(place IN (1, 2, 3), false)::INT AS is_podium
FROM race_results
WHERE abbreviation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, round_number, abbreviation ORDER BY row_id DESC) = 1
