WITH u AS (
  SELECT SongID, danceability, energy, CAST(key AS DOUBLE) AS key, loudness, CAST(mode AS DOUBLE) AS mode,
         speechiness, acousticness, instrumentalness, liveness, valence, tempo, shard
  FROM feature_rows
  UNION ALL
  SELECT SongID, danceability, energy, CAST(key AS DOUBLE) AS key, loudness, CAST(mode AS DOUBLE) AS mode,
         speechiness, acousticness, instrumentalness, liveness, valence, tempo, shard
  FROM legacy_feature_rows
),
v AS (SELECT SongID, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, count(*) AS n FROM u GROUP BY SongID, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo),
per AS (SELECT SongID, count(*) AS versions, CAST(sum(n) AS BIGINT) AS "rows" FROM v GROUP BY SongID HAVING count(*) >= 2),
sh AS (SELECT SongID, list_sort(list_distinct(list(shard))) AS shards FROM u GROUP BY SongID)
SELECT per.SongID, versions, "rows", shards FROM per JOIN sh ON per.SongID = sh.SongID
