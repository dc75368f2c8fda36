-- job: team_form
-- uses: timed_results
SELECT season, round_number, driver, team,
    pace_delta AS car_pace_delta,
    round(avg(pace_delta) OVER (by_team ROWS 4 PRECEDING), 12) + 0 AS recent_car_pace_delta_l5,
    round(avg(pace_delta) OVER (by_team ROWS 21 PRECEDING), 12) + 0 AS team_avg_pace_delta_l22,
    avg(coalesce(status = 'Finished', false)::INT) OVER (by_team ROWS 21 PRECEDING)
        AS overall_reliability_rate_l22
FROM timed_results
WINDOW by_team AS (PARTITION BY team ORDER BY season, round_number, driver)
