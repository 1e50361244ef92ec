WITH u AS (
  SELECT shard, CASE WHEN NOT (CAST(danceability AS VARCHAR) ILIKE '%nan%') THEN danceability END AS danceability, CASE WHEN NOT (CAST(energy AS VARCHAR) ILIKE '%nan%') THEN energy END AS energy, CASE WHEN NOT (CAST(key AS VARCHAR) ILIKE '%nan%') THEN key END AS key, CASE WHEN NOT (CAST(loudness AS VARCHAR) ILIKE '%nan%') THEN loudness END AS loudness, CASE WHEN NOT (CAST(mode AS VARCHAR) ILIKE '%nan%') THEN mode END AS mode, CASE WHEN NOT (CAST(speechiness AS VARCHAR) ILIKE '%nan%') THEN speechiness END AS speechiness, CASE WHEN NOT (CAST(acousticness AS VARCHAR) ILIKE '%nan%') THEN acousticness END AS acousticness, CASE WHEN NOT (CAST(instrumentalness AS VARCHAR) ILIKE '%nan%') THEN instrumentalness END AS instrumentalness, CASE WHEN NOT (CAST(liveness AS VARCHAR) ILIKE '%nan%') THEN liveness END AS liveness, CASE WHEN NOT (CAST(valence AS VARCHAR) ILIKE '%nan%') THEN valence END AS valence, CASE WHEN NOT (CAST(tempo AS VARCHAR) ILIKE '%nan%') THEN tempo END AS tempo FROM feature_rows
  UNION ALL
  SELECT shard, CASE WHEN NOT (CAST(CAST(danceability AS DOUBLE) AS VARCHAR) ILIKE '%nan%') THEN CAST(danceability AS DOUBLE) END AS danceability, CASE WHEN NOT (CAST(CAST(energy AS DOUBLE) AS VARCHAR) ILIKE '%nan%') THEN CAST(energy AS DOUBLE) END AS energy, CASE WHEN NOT (CAST(CAST(key AS DOUBLE) AS VARCHAR) ILIKE '%nan%') THEN CAST(key AS DOUBLE) END AS key, CASE WHEN NOT (CAST(CAST(loudness AS DOUBLE) AS VARCHAR) ILIKE '%nan%') THEN CAST(loudness AS DOUBLE) END AS loudness, CASE WHEN NOT (CAST(CAST(mode AS DOUBLE) AS VARCHAR) ILIKE '%nan%') THEN CAST(mode AS DOUBLE) END AS mode, CASE WHEN NOT (CAST(CAST(speechiness AS DOUBLE) AS VARCHAR) ILIKE '%nan%') THEN CAST(speechiness AS DOUBLE) END AS speechiness, CASE WHEN NOT (CAST(CAST(acousticness AS DOUBLE) AS VARCHAR) ILIKE '%nan%') THEN CAST(acousticness AS DOUBLE) END AS acousticness, CASE WHEN NOT (CAST(CAST(instrumentalness AS DOUBLE) AS VARCHAR) ILIKE '%nan%') THEN CAST(instrumentalness AS DOUBLE) END AS instrumentalness, CASE WHEN NOT (CAST(CAST(liveness AS DOUBLE) AS VARCHAR) ILIKE '%nan%') THEN CAST(liveness AS DOUBLE) END AS liveness, CASE WHEN NOT (CAST(CAST(valence AS DOUBLE) AS VARCHAR) ILIKE '%nan%') THEN CAST(valence AS DOUBLE) END AS valence, CASE WHEN NOT (CAST(CAST(tempo AS DOUBLE) AS VARCHAR) ILIKE '%nan%') THEN CAST(tempo AS DOUBLE) END AS tempo FROM legacy_feature_rows
)
SELECT shard, count(*) AS "rows", 'danceability' AS feature, count(danceability) AS present, avg(danceability) AS mean, stddev_samp(danceability) AS stddev FROM u GROUP BY shard
UNION ALL
SELECT shard, count(*) AS "rows", 'energy' AS feature, count(energy) AS present, avg(energy) AS mean, stddev_samp(energy) AS stddev FROM u GROUP BY shard
UNION ALL
SELECT shard, count(*) AS "rows", 'key' AS feature, count(key) AS present, avg(key) AS mean, stddev_samp(key) AS stddev FROM u GROUP BY shard
UNION ALL
SELECT shard, count(*) AS "rows", 'loudness' AS feature, count(loudness) AS present, avg(loudness) AS mean, stddev_samp(loudness) AS stddev FROM u GROUP BY shard
UNION ALL
SELECT shard, count(*) AS "rows", 'mode' AS feature, count(mode) AS present, avg(mode) AS mean, stddev_samp(mode) AS stddev FROM u GROUP BY shard
UNION ALL
SELECT shard, count(*) AS "rows", 'speechiness' AS feature, count(speechiness) AS present, avg(speechiness) AS mean, stddev_samp(speechiness) AS stddev FROM u GROUP BY shard
UNION ALL
SELECT shard, count(*) AS "rows", 'acousticness' AS feature, count(acousticness) AS present, avg(acousticness) AS mean, stddev_samp(acousticness) AS stddev FROM u GROUP BY shard
UNION ALL
SELECT shard, count(*) AS "rows", 'instrumentalness' AS feature, count(instrumentalness) AS present, avg(instrumentalness) AS mean, stddev_samp(instrumentalness) AS stddev FROM u GROUP BY shard
UNION ALL
SELECT shard, count(*) AS "rows", 'liveness' AS feature, count(liveness) AS present, avg(liveness) AS mean, stddev_samp(liveness) AS stddev FROM u GROUP BY shard
UNION ALL
SELECT shard, count(*) AS "rows", 'valence' AS feature, count(valence) AS present, avg(valence) AS mean, stddev_samp(valence) AS stddev FROM u GROUP BY shard
UNION ALL
SELECT shard, count(*) AS "rows", 'tempo' AS feature, count(tempo) AS present, avg(tempo) AS mean, stddev_samp(tempo) AS stddev FROM u GROUP BY shard
