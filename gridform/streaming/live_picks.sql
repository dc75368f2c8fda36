-- job: stream_sheet_predictions
-- uses: entrant_picks
SELECT try_cast(source AS BIGINT) AS file_id, race_id, pick_number, driver_id, driver_name,
    win_probability
FROM entrant_picks
WHERE file_id IS NOT NULL AND pick_number IS NOT NULL
