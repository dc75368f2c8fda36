-- job: status_breakdown
-- uses: current_results
SELECT season, status, results,
    results / sum(results) OVER (PARTITION BY season) AS season_share,
    CASE status WHEN 'Finished' THEN 0 ELSE results END AS training_dnfs,
    CASE status WHEN 'DNF' THEN results ELSE 0 END AS serving_dnfs,
    podiums
FROM (
    SELECT season, coalesce(status, '(missing)') AS status, count(*) AS results,
        count(*) FILTER (is_podium = 1) AS podiums
    FROM current_results GROUP BY ALL
)
