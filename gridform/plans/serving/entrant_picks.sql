-- uses: entrant_features, entrant_inputs, tree_nodes
WITH RECURSIVE walk AS (
    SELECT source, race_id, driver_id,
        unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node
    FROM entrant_features
    UNION ALL
    SELECT source, race_id, driver_id, tree_id,
        CASE
            WHEN i.source IS NOT NULL AND value IS NULL THEN if_missing
            WHEN coalesce(value, 0) < threshold THEN if_below
            ELSE if_not_below
        END
    FROM walk
    JOIN tree_nodes USING (tree_id, node)
    LEFT JOIN entrant_inputs i USING (source, race_id, driver_id, feature_name)
    WHERE leaf_value IS NULL
), scores AS (
    SELECT source, race_id, driver_id,
        1 / (1 + exp(-sum(leaf_value ORDER BY tree_id))) AS win_probability
    FROM walk
    JOIN tree_nodes USING (tree_id, node)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (sheet ORDER BY win_probability DESC, driver_id) AS position,
        count(*) FILTER (win_probability >= 0.5) OVER sheet AS confident
    FROM scores
    WINDOW sheet AS (PARTITION BY source, race_id)
)
SELECT source, race_id, driver_id, circuit_name, win_probability,
    coalesce(driver, 'Driver_' || driver_id) AS driver_name,
    CASE WHEN position <= coalesce(nullif(confident, 0), 3) THEN position::INT END AS pick_number
FROM ranked
JOIN entrant_features USING (source, race_id, driver_id)
LEFT JOIN driver_codes USING (driver_id)
