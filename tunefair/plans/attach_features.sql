WITH f AS (
  SELECT DISTINCT SongID, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo FROM feature_rows
)
SELECT h.Artist, h.Gender, h.SongId AS SongID, h.Popularity, h.Year, f.danceability, f.energy, f.key, f.loudness, f.mode, f.speechiness, f.acousticness, f.instrumentalness, f.liveness, f.valence, f.tempo
FROM track_hits h LEFT JOIN f ON h.SongId = f.SongID
