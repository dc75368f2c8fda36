-- uses: split_inputs, tree_nodes
WITH RECURSIVE walk AS (
    SELECT row_index, blanked, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node
    FROM (SELECT DISTINCT row_index, blanked FROM split_inputs)
    UNION ALL
    SELECT row_index, blanked, tree_id,
        CASE
            WHEN i.row_index IS NOT NULL AND value IS NULL THEN if_missing
            WHEN coalesce(value, 0) < threshold THEN if_below
            ELSE if_not_below
        END
    FROM walk
    JOIN tree_nodes USING (tree_id, node)
    LEFT JOIN split_inputs i USING (row_index, blanked, feature_name)
    WHERE leaf_value IS NULL
)
SELECT row_index, blanked, tree_id, leaf_value
FROM walk
JOIN tree_nodes USING (tree_id, node)
WHERE leaf_value IS NOT NULL
