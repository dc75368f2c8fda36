-- job: upsert_result_corrections
-- uses: current_results
SELECT season, round_number, driver, row_id, place, status, steward_note, published_at, first_place,
    row_id <> first_row_id AS was_revised,
    (is_podium = 1) <> coalesce(first_place IN (1, 2, 3), false) AS podium_changed
FROM current_results
JOIN (
    SELECT season, round_number, abbreviation, min(row_id) AS first_row_id,
        first(place ORDER BY row_id) AS first_place
    FROM race_results GROUP BY ALL
) USING (season, round_number, abbreviation)
