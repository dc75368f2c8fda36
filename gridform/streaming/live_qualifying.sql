-- job: stream_gap_to_pole
-- uses: current_qualifying
SELECT *,
    (qualifying_time - min(qualifying_time) OVER race) / 1e6 AS gap_to_pole,
    CASE WHEN qualifying_time IS NOT NULL
        THEN rank() OVER (race ORDER BY qualifying_time NULLS LAST)::INT END AS time_rank
FROM (
    SELECT season, round_number, driver, least(q1, q2, q3) AS qualifying_time
    FROM current_qualifying
)
WINDOW race AS (PARTITION BY season, round_number)
