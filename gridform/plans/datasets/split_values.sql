-- uses: split_rows
SELECT *
FROM (
    SELECT season, round_number, driver, row_index, split, is_podium,
        COLUMNS('_l5$|_l22$|_pole$|^grid_position$')::DOUBLE
    FROM split_rows
) UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS('_l5$|_l22$|_pole$|^grid_position$')))
