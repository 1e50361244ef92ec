WITH labels AS (
  SELECT name, min(gender) AS gender FROM artist_records
  WHERE gender IN ('Female', 'Male') GROUP BY name HAVING min(gender) = max(gender)
),
state AS (
  SELECT query, count(*) FILTER (WHERE error IS NULL AND tracks IS NOT NULL) AS ok_calls,
         count(*) FILTER (WHERE error IS NOT NULL) AS error_calls
  FROM search_responses GROUP BY query
)
SELECT l.name, l.gender, coalesce(s.error_calls, 0) AS failed_calls
FROM labels l LEFT JOIN state s ON l.name = s.query
WHERE coalesce(s.ok_calls, 0) = 0
