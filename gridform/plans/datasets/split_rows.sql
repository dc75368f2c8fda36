-- uses: form_features
SELECT *,
    row_number() OVER (ORDER BY season, round_number, constructor_id, driver) - 1 AS row_index,
    CASE
        WHEN row_index < count(*) OVER () * 1200 // 1758 THEN 'train'
        WHEN row_index < count(*) OVER () * 1550 // 1758 THEN 'val'
        ELSE 'test'
    END AS split,
    coalesce(finish_position IN (1, 2, 3), false)::INT AS is_podium
FROM form_features
