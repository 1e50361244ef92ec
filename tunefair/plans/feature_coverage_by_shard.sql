WITH have AS (
  SELECT SongID FROM feature_rows UNION SELECT SongID FROM legacy_feature_rows
),
flag AS (
  SELECT h.shard, h.SongId IN (SELECT SongID FROM have) AS is_covered FROM track_hits h
)
SELECT shard, count(*) AS tracks, count(*) FILTER (WHERE is_covered) AS covered,
       CAST(count(*) FILTER (WHERE is_covered) AS DOUBLE) / count(*) AS coverage
FROM flag GROUP BY ROLLUP (shard)
