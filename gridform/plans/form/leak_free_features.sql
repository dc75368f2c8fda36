-- job: leak_free_features
-- uses: history_in_context
WITH visits AS (
    SELECT *, finish_position - avg(finish_position) OVER (
        PARTITION BY driver, circuit_name ORDER BY season, round_number
    ) AS deviation
    FROM history_in_context
), team_after_race AS (
    SELECT constructor_id, season, round_number,
        avg(pace_delta) OVER (by_team ROWS 4 PRECEDING) AS pace_l5,
        avg(pace_delta) OVER (by_team ROWS 21 PRECEDING) AS pace_l22,
        avg(finished) OVER (by_team ROWS 21 PRECEDING) AS reliability
    FROM history_in_context
    WINDOW by_team AS (PARTITION BY constructor_id ORDER BY season, round_number, driver)
    QUALIFY driver = max(driver) OVER (PARTITION BY constructor_id, season, round_number)
), team_before_race AS (
    SELECT constructor_id, season, round_number,
        lag(COLUMNS('pace_|reliability')) OVER (
            PARTITION BY constructor_id ORDER BY season, round_number
        )
    FROM team_after_race
)
SELECT season, round_number, driver,
    avg(finish_position) OVER (by_driver ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
        AS avg_finish_position_l5,
    count(*) FILTER (finished = 0) OVER (by_driver ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
        AS recent_dnf_count_l5,
    avg(grid_position::BIGINT - finish_position)
        OVER (by_driver ROWS BETWEEN 22 PRECEDING AND 1 PRECEDING) AS avg_racecraft_score_l22,
    round(avg(deviation) OVER (by_circuit ROWS BETWEEN 22 PRECEDING AND 1 PRECEDING), 12) + 0
        AS track_specialization_index_l22,
    round(pace_l5, 12) + 0 AS recent_car_pace_delta_l5,
    round(pace_l22, 12) + 0 AS team_avg_pace_delta_l22,
    reliability AS overall_reliability_rate_l22,
    qualifying_gap_to_pole,
    grid_position,
    coalesce(finish_position IN (1, 2, 3), false)::INT AS is_podium
FROM visits
JOIN team_before_race USING (constructor_id, season, round_number)
WINDOW by_driver AS (PARTITION BY driver ORDER BY season, round_number),
    by_circuit AS (PARTITION BY driver, circuit_name ORDER BY season, round_number)
