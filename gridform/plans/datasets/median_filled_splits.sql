-- job: training_median_fill
-- uses: split_values
WITH filled AS (
    SELECT season, round_number, driver, split, feature_name,
        coalesce(value, median(value) FILTER (split <> 'test') OVER (PARTITION BY feature_name), 0)
            AS filled_value,
        count(*) FILTER (value IS NULL) OVER (PARTITION BY row_index)::INT AS filled_count
    FROM split_values
)
SELECT * EXCLUDE (filled_count), filled_count
FROM filled PIVOT (first(filled_value) FOR feature_name IN (
    'avg_finish_position_l5', 'recent_dnf_count_l5', 'avg_racecraft_score_l22',
    'track_specialization_index_l22', 'recent_car_pace_delta_l5', 'team_avg_pace_delta_l22',
    'overall_reliability_rate_l22', 'qualifying_gap_to_pole', 'grid_position'
))
