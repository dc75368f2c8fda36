-- job: prepare_training_splits
-- uses: split_rows, train_circuits
SELECT season, round_number, driver, row_index, split, is_podium, COLUMNS('_l5$|_l22$|_pole$'),
    grid_position, circuit_name, circuit_slot
FROM split_rows
LEFT JOIN train_circuits USING (circuit_name)
