-- job: class_balance
-- uses: split_rows
SELECT name AS split,
    count(*) FILTER (is_podium = 1) AS positives,
    count(*) FILTER (is_podium = 0) AS negatives,
    negatives / nullif(positives, 0) AS positive_weight,
    count(DISTINCT race_id) AS races,
    arg_min(race_id, row_index) AS first_race_id,
    arg_max(race_id, row_index) AS last_race_id
FROM (
    VALUES ('train', 'train'), ('val', 'val'), ('test', 'test'),
        ('train_val', 'train'), ('train_val', 'val')
) AS parts (name, part)
LEFT JOIN split_rows s ON s.split = part
GROUP BY name
