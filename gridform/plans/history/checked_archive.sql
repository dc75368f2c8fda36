-- job: load_history_archive
WITH trimmed AS (
    SELECT row_id, nullif(COLUMNS('^(driver|race_id|circuit_name|constructor|status)$'), ''),
        trim(COLUMNS('^(season|driver_id|.*_position|.*_time|pit_stop_duration)$'), ' ')
    FROM history_archive
), durations AS (
    SELECT row_id, name,
        ((p.d::BIGINT * 24 + p.h::BIGINT) * 3600 + p.m::BIGINT * 60 + p.s::BIGINT) * 1000000
            + rpad(p.f, 6, '0')::BIGINT AS microseconds
    FROM (
        SELECT row_id, name, regexp_extract(
            text,
            '^([0-9]{1,4}) days ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(?:\.([0-9]{1,6}))?$',
            ['d', 'h', 'm', 's', 'f']
        ) AS p
        FROM trimmed UNPIVOT (text FOR name IN (qualifying_time, fastest_lap_time))
    )
    WHERE p.d <> ''
), typed AS (
    SELECT t.row_id,
        try_cast(regexp_extract(season, '^([0-9]+)(\.0)?$', 1) AS INT) AS season,
        try_cast(regexp_extract(race_id, '^[0-9]{4}_([0-9]{1,18})$', 1) AS BIGINT) AS round_number,
        driver, race_id, circuit_name,
        try_cast(regexp_extract(driver_id, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS driver_id,
        constructor,
        try_cast(regexp_extract(finish_position, '^([0-9]+)(\.0)?$', 1) AS INT) AS finish_position,
        status,
        try_cast(regexp_extract(grid_position, '^([0-9]+)(\.0)?$', 1) AS INT) AS grid_position,
        q.microseconds AS qualifying_time,
        l.microseconds AS fastest_lap_time,
        try_cast(regexp_extract(pit_stop_duration, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS pit
    FROM trimmed t
    LEFT JOIN durations q ON q.row_id = t.row_id AND q.name = 'qualifying_time'
    LEFT JOIN durations l ON l.row_id = t.row_id AND l.name = 'fastest_lap_time'
)
SELECT * EXCLUDE (pit), CASE WHEN isfinite(pit) THEN pit END AS pit_stop_duration,
    CASE
        WHEN season IS NULL OR round_number IS NULL THEN 'bad_race'
        WHEN driver IS NULL THEN 'no_driver'
        WHEN row_id < max(row_id) OVER (PARTITION BY season, round_number, driver) THEN 'repeated'
        ELSE 'ok'
    END AS verdict
FROM typed
