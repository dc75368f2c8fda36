-- job: export_training_csv
-- uses: split_rows, split_values, train_circuits, feature_names
SELECT split, slot, feature_name,
    count(value) AS value_count,
    count(*) - count(value) AS blank_count,
    sum(value) AS value_sum
FROM (
    SELECT split, slot, feature_name, value
    FROM split_values
    JOIN feature_names USING (feature_name)
    UNION ALL
    SELECT split, 9 + known.circuit_slot, 'circuit_name_' || known.circuit_name,
        (known.circuit_name = circuit_name)::INT
    FROM (
        SELECT *, unnest((SELECT list(train_circuits) FROM train_circuits)) AS known
        FROM split_rows
    )
)
GROUP BY ALL
