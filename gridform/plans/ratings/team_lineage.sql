-- job: team_lineage
-- uses: current_results
WITH RECURSIVE links AS (
    SELECT DISTINCT 'id:' || team_id AS a, 'name:' || team_name AS b FROM current_results
), both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reach AS (
    SELECT DISTINCT a AS member, a FROM both_ways WHERE a IS NOT NULL
    UNION
    SELECT member, b FROM reach JOIN both_ways USING (a) WHERE b IS NOT NULL
)
SELECT split_part(member, ':', 1) AS kind,
    member[strpos(member, ':') + 1:] AS label,
    coalesce(min(a) FILTER (a LIKE 'id:%'), member) AS lineage,
    count(*) FILTER (a LIKE 'id:%') AS lineage_ids,
    count(*) FILTER (a LIKE 'name:%') AS lineage_names
FROM reach
GROUP BY member
