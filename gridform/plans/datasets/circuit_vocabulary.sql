-- job: circuit_vocabulary
-- uses: split_rows, train_circuits
SELECT circuit_name, circuit_slot,
    CASE WHEN circuit_slot IS NOT NULL THEN 'circuit_name_' || circuit_name END AS indicator_name,
    count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'val') AS val_rows,
    count(*) FILTER (split = 'test') AS test_rows,
    count(*) FILTER (split IS NULL) AS sheet_rows
FROM (
    SELECT circuit_name, split FROM split_rows
    UNION ALL
    SELECT circuit_name, NULL FROM entry_sheets WHERE circuit_name IS NOT NULL
)
LEFT JOIN train_circuits USING (circuit_name)
GROUP BY circuit_name, circuit_slot
