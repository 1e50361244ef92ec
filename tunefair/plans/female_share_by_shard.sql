WITH labels AS (
  SELECT name, min(gender) AS gender FROM artist_records
  WHERE gender IN ('Female', 'Male') GROUP BY name HAVING min(gender) = max(gender)
),
j AS (SELECT h.shard, h.Artist, l.gender AS label FROM track_hits h JOIN labels l ON h.Artist = l.name)
SELECT shard, count(*) AS tracks, count(*) FILTER (WHERE label = 'Female') AS female,
       CAST(count(*) FILTER (WHERE label = 'Female') AS DOUBLE) / count(*) AS female_share,
       count(DISTINCT Artist) AS artists,
       CAST(count(DISTINCT Artist) FILTER (WHERE label = 'Female') AS DOUBLE) / count(DISTINCT Artist) AS female_artist_share
FROM j GROUP BY shard
