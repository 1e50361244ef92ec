WITH {catalog_chain}
SELECT Gender, count(*) AS tracks, avg(danceability) AS danceability, avg(energy) AS energy, avg(key) AS key, avg(loudness) AS loudness, avg(mode) AS mode, avg(speechiness) AS speechiness, avg(acousticness) AS acousticness, avg(instrumentalness) AS instrumentalness, avg(liveness) AS liveness, avg(valence) AS valence, avg(tempo) AS tempo
FROM prepared GROUP BY Gender
