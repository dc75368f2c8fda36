-- job: qualifying_gap_to_pole
-- uses: current_qualifying
SELECT season, round_number, driver, place AS grid_position,
    least(q1, q2, q3) / 1e6 AS best_seconds,
    coalesce(q3, q2, q1) / 1e6 AS last_seconds,
    (least(q1, q2, q3) - min(least(q1, q2, q3)) OVER race) / 1e6 AS best_gap,
    (coalesce(q3, q2, q1) - min(coalesce(q3, q2, q1)) OVER race) / 1e6 AS last_gap
FROM current_qualifying
WINDOW race AS (PARTITION BY season, round_number)
