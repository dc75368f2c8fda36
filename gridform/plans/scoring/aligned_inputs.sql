-- job: align_model_inputs
-- uses: split_rows, split_inputs
SELECT season, round_number, driver, slot, feature_name,
    CASE WHEN blanked IS NULL THEN 0 ELSE value END AS value
FROM (
    SELECT *, unnest((SELECT list(model_inputs) FROM model_inputs), recursive := true)
    FROM split_rows
    WHERE split = 'test'
)
LEFT JOIN (FROM split_inputs WHERE blanked = '') USING (row_index, feature_name)
