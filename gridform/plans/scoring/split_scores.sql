-- uses: split_rows, split_leaves
SELECT *
FROM split_rows
JOIN (
    SELECT row_index, blanked, 1 / (1 + exp(-sum(leaf_value ORDER BY tree_id))) AS probability
    FROM split_leaves GROUP BY ALL
) USING (row_index)
