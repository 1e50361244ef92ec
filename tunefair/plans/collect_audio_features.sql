WITH zipped AS (
  SELECT batch_id, song_ids, audio_features, len(song_ids) AS n_ids,
         unnest(generate_series(1, greatest(len(song_ids), len(audio_features)))) AS pos
  FROM feature_responses
  WHERE error IS NULL AND audio_features IS NOT NULL
),
collected AS (
  SELECT batch_id, CAST(pos AS INTEGER) AS pos, song_ids[pos] AS SongID, CASE WHEN NOT (CAST(audio_features[pos].danceability AS VARCHAR) ILIKE '%nan%') THEN audio_features[pos].danceability END AS danceability, CASE WHEN NOT (CAST(audio_features[pos].energy AS VARCHAR) ILIKE '%nan%') THEN audio_features[pos].energy END AS energy, CASE WHEN NOT (CAST(audio_features[pos].key AS VARCHAR) ILIKE '%nan%') THEN audio_features[pos].key END AS key, CASE WHEN NOT (CAST(audio_features[pos].loudness AS VARCHAR) ILIKE '%nan%') THEN audio_features[pos].loudness END AS loudness, CASE WHEN NOT (CAST(audio_features[pos].mode AS VARCHAR) ILIKE '%nan%') THEN audio_features[pos].mode END AS mode, CASE WHEN NOT (CAST(audio_features[pos].speechiness AS VARCHAR) ILIKE '%nan%') THEN audio_features[pos].speechiness END AS speechiness, CASE WHEN NOT (CAST(audio_features[pos].acousticness AS VARCHAR) ILIKE '%nan%') THEN audio_features[pos].acousticness END AS acousticness, CASE WHEN NOT (CAST(audio_features[pos].instrumentalness AS VARCHAR) ILIKE '%nan%') THEN audio_features[pos].instrumentalness END AS instrumentalness, CASE WHEN NOT (CAST(audio_features[pos].liveness AS VARCHAR) ILIKE '%nan%') THEN audio_features[pos].liveness END AS liveness, CASE WHEN NOT (CAST(audio_features[pos].valence AS VARCHAR) ILIKE '%nan%') THEN audio_features[pos].valence END AS valence, CASE WHEN NOT (CAST(audio_features[pos].tempo AS VARCHAR) ILIKE '%nan%') THEN audio_features[pos].tempo END AS tempo
  FROM zipped
  WHERE pos <= n_ids AND audio_features[pos] IS NOT NULL
)
SELECT * FROM collected
