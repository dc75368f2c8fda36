-- job: export_serving_csv
-- uses: entrant_features, train_circuits
SELECT e.* EXCLUDE (source, circuit_name, circuit_slot),
    (SELECT count(*) FROM train_circuits)::INT AS indicator_count,
    'circuit_name_' || t.circuit_name AS indicator_name,
    t.circuit_slot
FROM entrant_features e
LEFT JOIN train_circuits t ON t.circuit_name = e.circuit_name
WHERE source = 'typed'
