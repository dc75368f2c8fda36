-- job: union_archive_and_history
-- uses: race_history, checked_archive
SELECT *,
    row_number() OVER (PARTITION BY driver ORDER BY season, round_number, origin)::INT
        AS career_start
FROM (
    SELECT 'sessions' AS origin, * FROM race_history
    UNION ALL BY NAME
    SELECT 'archive' AS origin, * EXCLUDE (row_id, verdict) FROM checked_archive WHERE verdict = 'ok'
)
