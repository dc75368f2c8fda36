-- job: time_series_folds
-- uses: split_rows
WITH folds AS (
    SELECT fold::INT AS fold, m // 6 AS size, m - (5 - fold) * size AS first_tested
    FROM (SELECT unnest(range(5)) AS fold, count(*) AS m FROM split_rows WHERE split <> 'test')
)
SELECT fold, row_index,
    CASE WHEN row_index < first_tested THEN 'train' ELSE 'test' END AS fold_role,
    season, round_number, driver, is_podium
FROM split_rows
JOIN folds ON size > 0 AND row_index < first_tested + size
