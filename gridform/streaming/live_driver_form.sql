-- job: stream_driver_form
-- uses: current_results
SELECT driver, season AS last_season, round_number AS last_round_number,
    avg(place) OVER (career ROWS 4 PRECEDING) AS avg_finish_position_l5,
    count(*) FILTER (status IS DISTINCT FROM 'Finished') OVER (career ROWS 4 PRECEDING)
        AS recent_dnf_count_l5,
    avg(coalesce(status = 'Finished', false)::INT) OVER (career ROWS 21 PRECEDING)
        AS finish_rate_l22
FROM current_results
WINDOW career AS (PARTITION BY driver ORDER BY season, round_number)
QUALIFY lead(season) OVER career IS NULL
