SELECT *
FROM laps
WHERE driver IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY season, round_number, driver, lap_number ORDER BY row_id DESC
) = 1
