-- job: driver_season_summary
-- uses: history_in_context
SELECT season, driver,
    count(*) AS starts,
    count(*) FILTER (finish_position = 1) AS wins,
    count(*) FILTER (finish_position IN (1, 2, 3)) AS podiums,
    count(*) FILTER (finished = 0) AS non_finishes,
    avg(finish_position) AS mean_finish,
    avg(grid_position::BIGINT - finish_position) AS mean_places_gained,
    avg(qualifying_gap_to_pole) AS mean_gap_to_pole,
    last(constructor ORDER BY round_number) AS last_constructor
FROM history_in_context
GROUP BY ALL
