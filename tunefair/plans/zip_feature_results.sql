WITH zipped AS (
  SELECT batch_id, song_ids, audio_features, len(song_ids) AS n_ids,
         unnest(generate_series(1, greatest(len(song_ids), len(audio_features)))) AS pos
  FROM feature_responses
  WHERE error IS NULL AND audio_features IS NOT NULL
)
SELECT batch_id, CAST(pos AS INTEGER) AS pos, song_ids[pos] AS SongID, audio_features[pos] IS NOT NULL AS answered,
       audio_features[pos].danceability AS danceability, audio_features[pos].energy AS energy, audio_features[pos].key AS key, audio_features[pos].loudness AS loudness, audio_features[pos].mode AS mode, audio_features[pos].speechiness AS speechiness, audio_features[pos].acousticness AS acousticness, audio_features[pos].instrumentalness AS instrumentalness, audio_features[pos].liveness AS liveness, audio_features[pos].valence AS valence, audio_features[pos].tempo AS tempo
FROM zipped
