-- uses: split_scores
SELECT blanked,
    (sum(is_podium * mid_rank) - sum(is_podium) * (sum(is_podium) + 1) / 2)
        / nullif(sum(is_podium) * sum(1 - is_podium), 0) AS roc_auc
FROM (
    SELECT blanked, is_podium, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM split_scores
    WHERE split = 'test'
    WINDOW rising AS (PARTITION BY blanked ORDER BY probability)
)
GROUP BY blanked
