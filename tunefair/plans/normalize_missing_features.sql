SELECT SongID, CASE WHEN NOT (CAST(danceability AS VARCHAR) ILIKE '%nan%') THEN danceability END AS danceability, CASE WHEN NOT (CAST(energy AS VARCHAR) ILIKE '%nan%') THEN energy END AS energy, CASE WHEN NOT (CAST(key AS VARCHAR) ILIKE '%nan%') THEN key END AS key, CASE WHEN NOT (CAST(loudness AS VARCHAR) ILIKE '%nan%') THEN loudness END AS loudness, CASE WHEN NOT (CAST(mode AS VARCHAR) ILIKE '%nan%') THEN mode END AS mode, CASE WHEN NOT (CAST(speechiness AS VARCHAR) ILIKE '%nan%') THEN speechiness END AS speechiness, CASE WHEN NOT (CAST(acousticness AS VARCHAR) ILIKE '%nan%') THEN acousticness END AS acousticness, CASE WHEN NOT (CAST(instrumentalness AS VARCHAR) ILIKE '%nan%') THEN instrumentalness END AS instrumentalness, CASE WHEN NOT (CAST(liveness AS VARCHAR) ILIKE '%nan%') THEN liveness END AS liveness, CASE WHEN NOT (CAST(valence AS VARCHAR) ILIKE '%nan%') THEN valence END AS valence, CASE WHEN NOT (CAST(tempo AS VARCHAR) ILIKE '%nan%') THEN tempo END AS tempo, shard FROM feature_rows
