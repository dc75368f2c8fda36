-- job: driver_recent_form
-- uses: current_results
SELECT season, round_number, driver,
    row_number() OVER career::INT AS start_number,
    avg(place) OVER (career ROWS 4 PRECEDING) AS avg_finish_position_l5,
    count(*) FILTER (status IS DISTINCT FROM 'Finished') OVER (career ROWS 4 PRECEDING)
        AS recent_dnf_count_l5
FROM current_results
WINDOW career AS (PARTITION BY driver ORDER BY season, round_number)
