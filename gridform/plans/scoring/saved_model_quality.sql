-- job: evaluate_saved_model
-- uses: split_scores, test_areas
WITH tested AS (
    SELECT is_podium, (probability >= 0.5)::INT AS predicted,
        row_number() OVER (PARTITION BY season, round_number ORDER BY probability DESC, driver)
            AS race_rank
    FROM split_scores
    WHERE split = 'test' AND blanked = ''
), classes AS (
    SELECT class,
        count(*) FILTER (is_podium = class) AS support,
        count(*) FILTER (is_podium = class AND predicted = class) AS correct,
        coalesce(correct / nullif(count(*) FILTER (predicted = class), 0), 0) AS precision,
        coalesce(correct / nullif(support, 0), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS fscore
    FROM (VALUES (0), (1)) AS labels (class)
    LEFT JOIN tested ON class IN (is_podium, predicted)
    GROUP BY class
), figures AS (
    FROM classes UNPIVOT (figure FOR name IN (precision, recall, fscore))
)
SELECT 'roc_auc' AS metric, max(roc_auc) AS value FROM test_areas WHERE blanked = ''
UNION ALL SELECT 'accuracy', coalesce(avg((is_podium = predicted)::INT), 0) FROM tested
UNION ALL SELECT 'support_' || class, support FROM classes
UNION ALL SELECT name || '_' || class, figure FROM figures
UNION ALL SELECT name || '_macro', avg(figure) FROM figures GROUP BY name
UNION ALL SELECT name || '_weighted', coalesce(sum(figure * support) / nullif(sum(support), 0), 0)
    FROM figures GROUP BY name
UNION ALL SELECT 'podium_accuracy', coalesce(avg((race_rank <= 3)::INT), 0)
    FROM tested WHERE is_podium = 1
