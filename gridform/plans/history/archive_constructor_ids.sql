-- job: repair_constructor_ids
SELECT row_id, name AS constructor,
    CASE WHEN name IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY name NULLS LAST) END
        AS constructor_id
FROM (SELECT row_id, nullif(constructor, '') AS name FROM history_archive)
