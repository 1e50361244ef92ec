WITH {catalog_chain}
SELECT 'danceability' AS feature, CAST(1 AS INTEGER) AS ordinal, count(danceability) AS n, avg(danceability) AS mean, CASE WHEN count(danceability) >= 2 THEN stddev_samp(danceability) END AS stddev, CAST(min(danceability) AS DOUBLE) AS min, CAST(max(danceability) AS DOUBLE) AS max FROM prepared
UNION ALL
SELECT 'energy' AS feature, CAST(2 AS INTEGER) AS ordinal, count(energy) AS n, avg(energy) AS mean, CASE WHEN count(energy) >= 2 THEN stddev_samp(energy) END AS stddev, CAST(min(energy) AS DOUBLE) AS min, CAST(max(energy) AS DOUBLE) AS max FROM prepared
UNION ALL
SELECT 'key' AS feature, CAST(3 AS INTEGER) AS ordinal, count(key) AS n, avg(key) AS mean, CASE WHEN count(key) >= 2 THEN stddev_samp(key) END AS stddev, CAST(min(key) AS DOUBLE) AS min, CAST(max(key) AS DOUBLE) AS max FROM prepared
UNION ALL
SELECT 'loudness' AS feature, CAST(4 AS INTEGER) AS ordinal, count(loudness) AS n, avg(loudness) AS mean, CASE WHEN count(loudness) >= 2 THEN stddev_samp(loudness) END AS stddev, CAST(min(loudness) AS DOUBLE) AS min, CAST(max(loudness) AS DOUBLE) AS max FROM prepared
UNION ALL
SELECT 'mode' AS feature, CAST(5 AS INTEGER) AS ordinal, count(mode) AS n, avg(mode) AS mean, CASE WHEN count(mode) >= 2 THEN stddev_samp(mode) END AS stddev, CAST(min(mode) AS DOUBLE) AS min, CAST(max(mode) AS DOUBLE) AS max FROM prepared
UNION ALL
SELECT 'speechiness' AS feature, CAST(6 AS INTEGER) AS ordinal, count(speechiness) AS n, avg(speechiness) AS mean, CASE WHEN count(speechiness) >= 2 THEN stddev_samp(speechiness) END AS stddev, CAST(min(speechiness) AS DOUBLE) AS min, CAST(max(speechiness) AS DOUBLE) AS max FROM prepared
UNION ALL
SELECT 'acousticness' AS feature, CAST(7 AS INTEGER) AS ordinal, count(acousticness) AS n, avg(acousticness) AS mean, CASE WHEN count(acousticness) >= 2 THEN stddev_samp(acousticness) END AS stddev, CAST(min(acousticness) AS DOUBLE) AS min, CAST(max(acousticness) AS DOUBLE) AS max FROM prepared
UNION ALL
SELECT 'instrumentalness' AS feature, CAST(8 AS INTEGER) AS ordinal, count(instrumentalness) AS n, avg(instrumentalness) AS mean, CASE WHEN count(instrumentalness) >= 2 THEN stddev_samp(instrumentalness) END AS stddev, CAST(min(instrumentalness) AS DOUBLE) AS min, CAST(max(instrumentalness) AS DOUBLE) AS max FROM prepared
UNION ALL
SELECT 'liveness' AS feature, CAST(9 AS INTEGER) AS ordinal, count(liveness) AS n, avg(liveness) AS mean, CASE WHEN count(liveness) >= 2 THEN stddev_samp(liveness) END AS stddev, CAST(min(liveness) AS DOUBLE) AS min, CAST(max(liveness) AS DOUBLE) AS max FROM prepared
UNION ALL
SELECT 'valence' AS feature, CAST(10 AS INTEGER) AS ordinal, count(valence) AS n, avg(valence) AS mean, CASE WHEN count(valence) >= 2 THEN stddev_samp(valence) END AS stddev, CAST(min(valence) AS DOUBLE) AS min, CAST(max(valence) AS DOUBLE) AS max FROM prepared
UNION ALL
SELECT 'tempo' AS feature, CAST(11 AS INTEGER) AS ordinal, count(tempo) AS n, avg(tempo) AS mean, CASE WHEN count(tempo) >= 2 THEN stddev_samp(tempo) END AS stddev, CAST(min(tempo) AS DOUBLE) AS min, CAST(max(tempo) AS DOUBLE) AS max FROM prepared
