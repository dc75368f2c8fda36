SELECT *
FROM (
    VALUES (0, 'avg_finish_position_l5'), (1, 'recent_dnf_count_l5'),
        (2, 'avg_racecraft_score_l22'), (3, 'track_specialization_index_l22'),
        (4, 'recent_car_pace_delta_l5'), (5, 'team_avg_pace_delta_l22'),
        (6, 'overall_reliability_rate_l22'), (7, 'qualifying_gap_to_pole'), (8, 'grid_position')
) AS features (slot, feature_name)
