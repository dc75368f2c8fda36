-- job: feature_profile_by_split
-- uses: split_values
SELECT split, feature_name,
    count(value) AS value_count,
    count(*) - count(value) AS null_count,
    avg(value) AS mean_value,
    stddev_pop(value) AS std_value,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) FILTER (is_podium = 1) AS podium_mean,
    avg(value) FILTER (is_podium = 0) AS other_mean
FROM split_values
GROUP BY ALL
