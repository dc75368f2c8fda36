-- job: race_team_codes
-- uses: current_results
SELECT season, round_number, driver, team_name, coalesce(code, 0)::INT AS team_code
FROM current_results
LEFT JOIN (
    SELECT season, round_number, team_name,
        row_number() OVER (PARTITION BY season, round_number ORDER BY min(row_id)) AS code
    FROM current_results
    WHERE team_name IS NOT NULL
    GROUP BY season, round_number, team_name
) USING (season, round_number, team_name)
