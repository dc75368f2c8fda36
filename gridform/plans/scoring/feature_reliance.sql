-- job: saved_model_feature_reliance
-- uses: test_areas, feature_names
SELECT feature_name,
    (SELECT roc_auc FROM test_areas WHERE blanked = '') AS base_auc,
    roc_auc AS blanked_auc,
    (SELECT roc_auc FROM test_areas WHERE blanked = '') - roc_auc AS auc_drop
FROM feature_names
LEFT JOIN test_areas ON blanked = feature_name
