-- job: teammate_comparison
-- uses: timed_results
SELECT season, team, driver,
    count(*) AS starts,
    sum(beaten)::BIGINT AS mates_beaten,
    sum(ahead)::BIGINT AS mates_ahead,
    round(avg(pace_delta), 12) + 0 AS mean_pace_delta
FROM (
    SELECT season, round_number, team, own.driver, own.pace_delta,
        count(*) FILTER (mate.place > own.place) AS beaten,
        count(*) FILTER (mate.place < own.place) AS ahead
    FROM timed_results own
    JOIN timed_results mate USING (season, round_number, team)
    GROUP BY ALL
)
GROUP BY ALL
