-- job: export_history_csv
-- uses: race_history
WITH durations AS (
    SELECT (t - rest) // 86400000000 || CASE WHEN t < 0 THEN ' days +' ELSE ' days ' END
        || replace(strftime(make_timestamp(rest), '%H:%M:%S.%f'), '.000000', '') AS text, t
    FROM (
        SELECT DISTINCT t, (t % 86400000000 + 86400000000) % 86400000000 AS rest
        FROM (SELECT unnest([qualifying_time, fastest_lap_time]) AS t FROM race_history)
    )
)
SELECT h.* REPLACE (
    nullif(driver, '') AS driver,
    nullif(circuit_name, '') AS circuit_name,
    nullif(constructor, '') AS constructor,
    nullif(status, '') AS status,
    q.text AS qualifying_time,
    l.text AS fastest_lap_time
)
FROM race_history h
LEFT JOIN durations q ON q.t = h.qualifying_time
LEFT JOIN durations l ON l.t = h.fastest_lap_time
