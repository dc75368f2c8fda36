-- uses: race_history
SELECT *,
    (qualifying_time - min(qualifying_time) OVER (PARTITION BY season, round_number)) / 1e6
        AS qualifying_gap_to_pole,
    (fastest_lap_time - avg(fastest_lap_time) OVER (
        PARTITION BY season, round_number, constructor_id
    )) / 1e6 AS pace_delta,
    coalesce(status = 'Finished', false)::INT AS finished
FROM race_history
