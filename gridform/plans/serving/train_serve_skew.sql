-- job: train_serve_skew
-- uses: feature_names, split_rows, split_values, entrant_inputs
WITH pairs AS (
    SELECT feature_name, t.value AS training, s.value AS serving
    FROM split_rows
    JOIN split_values t USING (row_index)
    JOIN entrant_inputs s USING (race_id, driver_id, feature_name)
    WHERE source = 'typed' AND t.value IS NOT NULL AND s.value IS NOT NULL
)
SELECT feature_name,
    count(training) AS pair_count,
    avg(training) AS training_mean,
    avg(serving) AS serving_mean,
    avg(abs(training - serving)) AS mean_abs_difference,
    max(abs(training - serving)) AS max_abs_difference
FROM feature_names
LEFT JOIN pairs USING (feature_name)
GROUP BY ALL
