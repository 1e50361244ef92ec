WITH {catalog_chain}
SELECT 1 AS step_no, 'catalog' AS step, (SELECT count(*) FROM catalog) AS "rows"
UNION ALL SELECT 2, 'distinct', (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog))
UNION ALL SELECT 3, 'complete', (SELECT count(*) FROM complete)
UNION ALL SELECT 4, 'one_per_song', (SELECT count(*) FROM one_per_song)
