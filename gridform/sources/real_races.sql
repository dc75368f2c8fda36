SELECT season, round_number, event_name AS circuit_name, season || '_' || round_number AS race_id
FROM race_schedule
WHERE NOT is_testing
