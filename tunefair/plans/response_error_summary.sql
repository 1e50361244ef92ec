WITH calls AS (
  SELECT 'search' AS source, CAST(shard AS VARCHAR) AS shard, error, fetched_at FROM search_responses
  UNION ALL
  SELECT 'features' AS source, shard, error, fetched_at FROM feature_responses
)
SELECT source, shard, error, count(*) AS calls, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM calls GROUP BY source, shard, error
