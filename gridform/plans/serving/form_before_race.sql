-- uses: sheet_entrants, form_features
WITH requests AS (
    SELECT driver_id, race_season, race_number FROM sheet_entrants
    UNION
    SELECT driver_id, season, round_number FROM form_features
), past AS (
    SELECT r.*, f.* EXCLUDE (driver_id), row_number() OVER (
        PARTITION BY r.driver_id, race_season, race_number
        ORDER BY season DESC, round_number DESC, driver DESC
    ) AS recency
    FROM requests r
    LEFT JOIN form_features f
        ON f.driver_id = r.driver_id AND (season, round_number) < (race_season, race_number)
)
SELECT driver_id, race_season, race_number,
    count(driver) AS history_rows,
    avg(finish_position) FILTER (recency <= 5) AS avg_finish_position_l5,
    count(*) FILTER (recency <= 5 AND status = 'DNF') AS recent_dnf_count_l5,
    avg(avg_racecraft_score_l22) FILTER (recency <= 22) AS avg_racecraft_score_l22,
    avg(track_specialization_index_l22) FILTER (recency <= 22) AS track_specialization_index_l22,
    avg(recent_car_pace_delta_l5) FILTER (recency <= 5) AS recent_car_pace_delta_l5,
    avg(team_avg_pace_delta_l22) FILTER (recency <= 22) AS team_avg_pace_delta_l22,
    avg(overall_reliability_rate_l22) FILTER (recency <= 22) AS overall_reliability_rate_l22
FROM past
GROUP BY ALL
