-- job: build_features_from_archive
-- uses: checked_archive
WITH starts AS (
    SELECT *, coalesce(status = 'Finished', false)::INT AS finished,
        (fastest_lap_time - avg(fastest_lap_time) OVER (
            PARTITION BY season, round_number, constructor
        )) / 1e6 AS pace_delta
    FROM checked_archive
    WHERE verdict = 'ok'
)
SELECT season, round_number, driver, race_id, circuit_name, driver_id, constructor,
    CASE WHEN constructor IS NULL THEN 0
        ELSE dense_rank() OVER (ORDER BY constructor NULLS LAST) END AS constructor_id,
    finish_position, status, grid_position, qualifying_time, fastest_lap_time, pit_stop_duration,
    avg(finish_position) OVER (by_driver ROWS 4 PRECEDING) AS avg_finish_position_l5,
    (sum(1 - finished) OVER (by_driver ROWS 4 PRECEDING))::BIGINT AS recent_dnf_count_l5,
    avg(grid_position::BIGINT - finish_position) OVER (by_driver ROWS 21 PRECEDING)
        AS avg_racecraft_score_l22,
    avg(finish_position) OVER (by_circuit ROWS 21 PRECEDING)
        - avg(finish_position) OVER (PARTITION BY driver, circuit_name)
        AS track_specialization_index_l22,
    round(avg(pace_delta) OVER (by_team ROWS 4 PRECEDING), 12) + 0 AS recent_car_pace_delta_l5,
    round(avg(pace_delta) OVER (by_team ROWS 21 PRECEDING), 12) + 0 AS team_avg_pace_delta_l22,
    avg(finished) OVER (by_team ROWS 21 PRECEDING) AS overall_reliability_rate_l22,
    (qualifying_time - min(qualifying_time) OVER (PARTITION BY season, round_number)) / 1e6
        AS qualifying_gap_to_pole
FROM starts
WINDOW by_driver AS (PARTITION BY driver ORDER BY season, round_number),
    by_circuit AS (PARTITION BY driver, circuit_name ORDER BY season, round_number),
    by_team AS (PARTITION BY constructor ORDER BY season, round_number, driver)
