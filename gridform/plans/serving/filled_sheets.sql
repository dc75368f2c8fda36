-- job: sheet_gaps_filled
-- uses: sheet_entrants
SELECT race_id, driver_id,
    coalesce(e.qualifying_gap_to_pole, median(e.qualifying_gap_to_pole) OVER sheet)
        AS qualifying_gap_to_pole,
    coalesce(e.grid_position, median(e.grid_position) OVER sheet) AS grid_position,
    e.qualifying_gap_to_pole IS NULL AND count(e.qualifying_gap_to_pole) OVER sheet > 0
        AS gap_filled,
    e.grid_position IS NULL AND count(e.grid_position) OVER sheet > 0 AS grid_filled
FROM sheet_entrants e
WHERE source = 'typed'
WINDOW sheet AS (PARTITION BY race_id)
