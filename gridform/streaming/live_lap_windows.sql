-- job: stream_lap_windows
SELECT season, round_number,
    to_timestamp(floor(epoch_us(ended_at) / 300e6) * 300) AS window_start,
    count(*) AS records,
    count(lap_time) AS timed_records,
    count(pit_in_time) AS pit_entries,
    min(lap_time) / 1e6 AS best_seconds,
    avg(lap_time) / 1e6 AS mean_seconds
FROM (SELECT DISTINCT * FROM laps)
GROUP BY ALL
