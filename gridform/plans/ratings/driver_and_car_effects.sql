-- job: driver_and_car_effects
-- uses: current_results
WITH RECURSIVE used AS (
    SELECT driver, team, place - avg(place) OVER () AS residual
    FROM current_results
    WHERE team IS NOT NULL AND place IS NOT NULL
), sides AS (
    SELECT 'team' AS kind, team AS label, 'driver' AS next_kind, driver AS next_label, residual
    FROM used
    UNION ALL
    SELECT 'driver', driver, 'team', team, residual FROM used
), effects AS (
    SELECT DISTINCT 0 AS step, 'team' AS kind, team AS label, 0::BIGINT AS starts,
        0::DOUBLE AS effect
    FROM used
    UNION ALL
    SELECT step + 1, next_kind, next_label, count(*), sum(residual - effect) / (count(*) + 1)
    FROM effects
    JOIN sides USING (kind, label)
    WHERE step < 30
    GROUP BY step, next_kind, next_label
)
SELECT * EXCLUDE (step) FROM effects WHERE step >= 29
