-- job: season_form_leaders
-- uses: current_results, real_races
WITH at_season_end AS (
    SELECT season, driver, count(place) OVER last_five AS placed_starts,
        avg(place) OVER last_five AS avg_finish_position_l5
    FROM current_results
    JOIN real_races USING (season, round_number)
    WINDOW last_five AS (PARTITION BY driver ORDER BY season, round_number ROWS 4 PRECEDING)
    QUALIFY round_number = max(round_number) OVER (PARTITION BY driver, season)
)
SELECT season,
    row_number() OVER (
        PARTITION BY season ORDER BY avg_finish_position_l5, placed_starts DESC, driver
    )::INT AS form_rank,
    driver, placed_starts, avg_finish_position_l5
FROM at_season_end
WHERE placed_starts > 0
QUALIFY form_rank <= 10
