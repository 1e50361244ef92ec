WITH labels AS (
  SELECT name, min(gender) AS gender FROM artist_records
  WHERE gender IN ('Female', 'Male') GROUP BY name HAVING min(gender) = max(gender)
),
j AS (SELECT h.shard, h.Gender, l.gender AS label FROM track_hits h LEFT JOIN labels l ON h.Artist = l.name)
SELECT shard, count(*) AS "rows", count(label) AS labelled,
       count(*) FILTER (WHERE label IS NOT NULL AND (Gender IS NULL OR Gender <> label)) AS mismatched,
       CASE WHEN count(label) > 0 THEN CAST(count(*) FILTER (WHERE label IS NOT NULL AND (Gender IS NULL OR Gender <> label)) AS DOUBLE) / count(label) END AS mismatch_share
FROM j GROUP BY shard
