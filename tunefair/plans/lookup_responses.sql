WITH labels AS (
  SELECT name, min(gender) AS gender FROM artist_records
  WHERE gender IN ('Female', 'Male') GROUP BY name HAVING min(gender) = max(gender)
),
state AS (
  SELECT query, count(*) AS calls, count(*) FILTER (WHERE error IS NULL AND tracks IS NOT NULL) AS ok_calls,
         arg_max(response_id, (fetched_at, response_id)) FILTER (WHERE error IS NULL AND tracks IS NOT NULL) AS latest
  FROM search_responses GROUP BY query
)
SELECT l.name, coalesce(s.calls, 0) AS calls,
       CASE WHEN s.ok_calls > 0 THEN 'answered' WHEN s.calls > 0 THEN 'failed' ELSE 'missing' END AS status,
       s.latest AS response_id, CAST(len(r.tracks.items) AS INTEGER) AS hits
FROM labels l LEFT JOIN state s ON l.name = s.query LEFT JOIN search_responses r ON r.response_id = s.latest
