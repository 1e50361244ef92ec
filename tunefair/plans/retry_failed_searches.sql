WITH per AS (
  SELECT query, count(*) AS failures, count(*) FILTER (WHERE error IS NULL AND tracks IS NOT NULL) AS ok_calls,
         arg_max(response_id, (fetched_at, response_id)) AS last_id
  FROM search_responses GROUP BY query
)
SELECT p.query, p.failures, r.error AS last_error, r.fetched_at AS last_failed_at
FROM per p JOIN search_responses r ON r.response_id = p.last_id
WHERE p.ok_calls = 0
