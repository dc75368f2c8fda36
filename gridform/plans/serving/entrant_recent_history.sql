-- job: entrant_recent_history
-- uses: sheet_entrants, current_results
SELECT race_id, driver_id,
    CASE WHEN driver IS NULL THEN 0 ELSE row_number() OVER (
        PARTITION BY race_id, driver_id ORDER BY season DESC, round_number DESC, driver DESC
    ) END::INT AS recency,
    season, round_number, driver, place, status
FROM sheet_entrants
LEFT JOIN current_results
    ON driver_number = driver_id AND (season, round_number) < (race_season, race_number)
WHERE source = 'typed'
QUALIFY recency <= 22
