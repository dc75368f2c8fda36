-- job: score_race_history
-- uses: split_scores
SELECT season, round_number, driver, race_id, constructor, finish_position, probability,
    (probability >= 0.5)::INT AS predicted,
    is_podium,
    row_number() OVER (PARTITION BY season, round_number ORDER BY probability DESC, driver)::INT
        AS race_rank
FROM split_scores
WHERE blanked = ''
