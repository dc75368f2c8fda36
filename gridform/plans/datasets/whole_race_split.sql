-- job: whole_race_split
-- uses: current_results
SELECT *,
    (sum(result_rows) OVER (ORDER BY season, round_number) - result_rows)::BIGINT AS first_index,
    CASE
        WHEN first_index < sum(result_rows) OVER () * 1200 // 1758 THEN 'train'
        WHEN first_index < sum(result_rows) OVER () * 1550 // 1758 THEN 'val'
        ELSE 'test'
    END AS split
FROM (
    SELECT season, round_number, count(*) AS result_rows, sum(is_podium)::BIGINT AS podium_rows
    FROM current_results GROUP BY ALL
)
