SELECT * FROM feature_rows WHERE SongID IS NOT NULL AND shard IS NOT NULL AND danceability IS NOT NULL AND NOT (CAST(danceability AS VARCHAR) ILIKE '%nan%') AND energy IS NOT NULL AND NOT (CAST(energy AS VARCHAR) ILIKE '%nan%') AND key IS NOT NULL AND NOT (CAST(key AS VARCHAR) ILIKE '%nan%') AND loudness IS NOT NULL AND NOT (CAST(loudness AS VARCHAR) ILIKE '%nan%') AND mode IS NOT NULL AND NOT (CAST(mode AS VARCHAR) ILIKE '%nan%') AND speechiness IS NOT NULL AND NOT (CAST(speechiness AS VARCHAR) ILIKE '%nan%') AND acousticness IS NOT NULL AND NOT (CAST(acousticness AS VARCHAR) ILIKE '%nan%') AND instrumentalness IS NOT NULL AND NOT (CAST(instrumentalness AS VARCHAR) ILIKE '%nan%') AND liveness IS NOT NULL AND NOT (CAST(liveness AS VARCHAR) ILIKE '%nan%') AND valence IS NOT NULL AND NOT (CAST(valence AS VARCHAR) ILIKE '%nan%') AND tempo IS NOT NULL AND NOT (CAST(tempo AS VARCHAR) ILIKE '%nan%')
