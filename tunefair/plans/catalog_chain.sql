labels AS (
  SELECT name, min(gender) AS gender
  FROM artist_records
  WHERE gender IN ('Female', 'Male')
  GROUP BY name
  HAVING min(gender) = max(gender)
),
tracks AS (
  SELECT h.Artist, l.gender AS Gender, h.SongId AS SongID, h.Popularity, h.Year
  FROM track_hits h JOIN labels l ON h.Artist = l.name
),
feature_union AS (
  SELECT SongID, danceability, energy, CAST(key AS DOUBLE) AS key, loudness, CAST(mode AS DOUBLE) AS mode,
         speechiness, acousticness, instrumentalness, liveness, valence, tempo
  FROM feature_rows
  UNION ALL
  SELECT SongID, danceability, energy, CAST(key AS DOUBLE) AS key, loudness, CAST(mode AS DOUBLE) AS mode,
         speechiness, acousticness, instrumentalness, liveness, valence, tempo
  FROM legacy_feature_rows
),
features AS (
  SELECT DISTINCT * FROM feature_union
),
catalog AS (
  SELECT t.Artist, t.Gender, t.SongID, t.Popularity, t.Year,
         f.danceability, f.energy, f.key, f.loudness, f.mode, f.speechiness,
         f.acousticness, f.instrumentalness, f.liveness, f.valence, f.tempo
  FROM tracks t LEFT JOIN features f ON t.SongID = f.SongID
),
complete AS (
  SELECT DISTINCT * FROM catalog
  WHERE Artist IS NOT NULL AND Gender IS NOT NULL AND SongID IS NOT NULL AND Popularity IS NOT NULL AND Year IS NOT NULL
    AND danceability IS NOT NULL AND NOT (CAST(danceability AS VARCHAR) ILIKE '%nan%') AND energy IS NOT NULL AND NOT (CAST(energy AS VARCHAR) ILIKE '%nan%')
    AND key IS NOT NULL AND NOT (CAST(key AS VARCHAR) ILIKE '%nan%') AND loudness IS NOT NULL AND NOT (CAST(loudness AS VARCHAR) ILIKE '%nan%')
    AND mode IS NOT NULL AND NOT (CAST(mode AS VARCHAR) ILIKE '%nan%') AND speechiness IS NOT NULL AND NOT (CAST(speechiness AS VARCHAR) ILIKE '%nan%')
    AND acousticness IS NOT NULL AND NOT (CAST(acousticness AS VARCHAR) ILIKE '%nan%') AND instrumentalness IS NOT NULL AND NOT (CAST(instrumentalness AS VARCHAR) ILIKE '%nan%')
    AND liveness IS NOT NULL AND NOT (CAST(liveness AS VARCHAR) ILIKE '%nan%') AND valence IS NOT NULL AND NOT (CAST(valence AS VARCHAR) ILIKE '%nan%')
    AND tempo IS NOT NULL AND NOT (CAST(tempo AS VARCHAR) ILIKE '%nan%')
),
one_per_song AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY SongID
      ORDER BY Artist, Gender, Popularity, Year, danceability, energy, key, loudness, mode, speechiness,
               acousticness, instrumentalness, liveness, valence, tempo) AS rn
    FROM complete)
  WHERE rn = 1
),
prepared AS (
  SELECT Artist,
         CAST(CASE Gender WHEN 'Female' THEN 1 WHEN 'Male' THEN 0 END AS INTEGER) AS Gender,
         SongID, Popularity,
         CASE WHEN regexp_full_match(Year, '[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS Year,
         danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo
  FROM one_per_song
),
split AS (
  SELECT * EXCLUDE (less, n),
         CASE WHEN 5 * less <= 3 * (n - 1) THEN 'train'
              WHEN 5 * less <= 4 * (n - 1) THEN 'validation'
              ELSE 'test' END AS split
  FROM (
    SELECT *, rank() OVER (ORDER BY Year NULLS FIRST) - 1 AS less, count(*) OVER () AS n
    FROM prepared)
)
