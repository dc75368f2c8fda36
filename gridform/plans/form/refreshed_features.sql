-- job: refresh_form_features
-- uses: form_features
SELECT season, round_number, driver, COLUMNS('_l5$|_l22$|_pole$'),
    CASE
        WHEN season = 2025 THEN 'inserted'
        WHEN track_specialization_index_l22 IS NOT NULL AND abs(
            avg(finish_position) OVER visits
            - avg(finish_position) FILTER (season < 2025) OVER visits
        ) > 1e-9 THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM form_features
WINDOW visits AS (PARTITION BY driver, circuit_name)
