SELECT SongID, danceability, energy, CAST(key AS DOUBLE) AS key, loudness, CAST(mode AS DOUBLE) AS mode,
       speechiness, acousticness, instrumentalness, liveness, valence, tempo, shard
FROM feature_rows
UNION ALL
SELECT SongID, danceability, energy, CAST(key AS DOUBLE) AS key, loudness, CAST(mode AS DOUBLE) AS mode,
       speechiness, acousticness, instrumentalness, liveness, valence, tempo, shard
FROM legacy_feature_rows
