-- job: driver_strength
-- uses: current_results
WITH RECURSIVE ratings AS (
    SELECT 0 AS iteration, driver, count(*) AS starts, sum(is_podium)::BIGINT AS podiums,
        1::DOUBLE AS strength
    FROM current_results GROUP BY driver
    UNION ALL
    SELECT iteration + 1, driver, starts, podiums, (1 + podiums) / (1 + sum(rate))
    FROM (
        SELECT iteration, driver, starts, podiums,
            sum(is_podium) OVER race / sum(strength) OVER race AS rate
        FROM ratings
        JOIN current_results USING (driver)
        WHERE iteration < 20
        WINDOW race AS (PARTITION BY season, round_number)
    )
    GROUP BY iteration, driver, starts, podiums
)
SELECT * EXCLUDE (iteration) FROM ratings WHERE iteration = 20
