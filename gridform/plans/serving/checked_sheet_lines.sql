-- job: load_sheet_files
WITH files AS (
    SELECT file_id, list_filter(
        regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line <> ''
    ) AS lines
    FROM sheet_files
), lines AS (
    SELECT file_id, (generate_subscripts(lines, 1) - 1)::INT AS line_number, list_transform(
        regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
    FROM files
), headers AS (
    SELECT file_id, list_transform(fields, lambda f: trim(f, ' ')) AS names
    FROM lines
    WHERE line_number = 0 AND list_sort(list_filter(names, lambda name: name IN (
        'Driver_ID', 'Grid_Position', 'Qualifying_Time', 'Race_ID', 'Circuit_Name'
    ))) = ['Circuit_Name', 'Driver_ID', 'Grid_Position', 'Qualifying_Time', 'Race_ID']
), typed AS (
    SELECT file_id, line_number, names,
        nullif(fields[list_position(names, 'Driver_ID')], '') AS driver_text,
        nullif(fields[list_position(names, 'Grid_Position')], '') AS grid_text,
        nullif(fields[list_position(names, 'Qualifying_Time')], '') AS time_text,
        nullif(fields[list_position(names, 'Race_ID')], '') AS race_id,
        nullif(fields[list_position(names, 'Circuit_Name')], '') AS circuit_name,
        try_cast(regexp_extract(driver_text, '^ *([0-9]+)(\.0)? *$', 1) AS BIGINT) AS driver_id,
        try_cast(regexp_extract(grid_text, '^ *([0-9]+)(\.0)? *$', 1) AS INT) AS grid_position,
        nullif(
            try_cast(regexp_extract(time_text, '^ *([0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE), 'inf'
        ) AS qualifying_time
    FROM lines
    LEFT JOIN headers USING (file_id)
    WHERE line_number > 0
)
SELECT file_id, line_number, driver_id, grid_position, qualifying_time, race_id, circuit_name,
    CASE
        WHEN names IS NULL THEN 'bad_header'
        WHEN driver_id IS NULL THEN 'bad_driver'
        WHEN regexp_full_match(race_id, '[0-9]{4}_[0-9]{1,18}') IS NOT true THEN 'bad_race_id'
        WHEN grid_text IS NOT NULL AND grid_position IS NULL THEN 'bad_number'
        WHEN time_text IS NOT NULL AND qualifying_time IS NULL THEN 'bad_number'
        ELSE 'ok'
    END AS verdict
FROM typed
