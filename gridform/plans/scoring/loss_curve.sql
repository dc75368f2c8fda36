-- job: saved_model_loss_curve
-- uses: split_rows, split_leaves
SELECT split, tree_count,
    avg(-ln(greatest(CASE is_podium WHEN 1 THEN probability ELSE 1 - probability END, 1e-15)))
        AS log_loss,
    avg(((probability >= 0.5)::INT = is_podium)::INT) AS accuracy
FROM split_rows
JOIN (
    SELECT row_index, row_number() OVER boosting::INT AS tree_count,
        1 / (1 + exp(-sum(leaf_value) OVER boosting)) AS probability
    FROM split_leaves
    WHERE blanked = ''
    WINDOW boosting AS (PARTITION BY row_index ORDER BY tree_id)
) USING (row_index)
GROUP BY ALL
