-- job: team_pace_against_field
-- uses: timed_results
WITH teams AS (
    SELECT season, round_number, team, avg(fastest_lap_time) AS team_lap
    FROM timed_results WHERE team IS NOT NULL GROUP BY ALL
), fields AS (
    SELECT season, round_number, avg(fastest_lap_time) AS field_lap
    FROM timed_results WHERE team IS NOT NULL GROUP BY ALL
)
SELECT season, round_number, team,
    team_lap / 1e6 AS team_seconds,
    (team_lap - field_lap) / 1e6 AS field_gap,
    avg(field_gap) OVER (by_team ROWS 4 PRECEDING) AS field_gap_l5,
    avg(field_gap) OVER (by_team ROWS 21 PRECEDING) AS field_gap_l22
FROM teams
JOIN fields USING (season, round_number)
WINDOW by_team AS (PARTITION BY team ORDER BY season, round_number)
