WITH {catalog_chain}
SELECT SongID, CAST(Popularity AS DOUBLE) AS label, [CAST(Gender AS DOUBLE), CAST(Year AS DOUBLE), CAST(danceability AS DOUBLE), CAST(energy AS DOUBLE), CAST(key AS DOUBLE), CAST(loudness AS DOUBLE), CAST(mode AS DOUBLE), CAST(speechiness AS DOUBLE), CAST(acousticness AS DOUBLE), CAST(instrumentalness AS DOUBLE), CAST(liveness AS DOUBLE), CAST(valence AS DOUBLE), CAST(tempo AS DOUBLE)] AS features
FROM prepared WHERE Year IS NOT NULL
