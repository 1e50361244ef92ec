WITH {catalog_chain},
base AS (
  SELECT row_number() OVER () AS rid, CAST(Gender AS DOUBLE) AS Gender, CAST(Popularity AS DOUBLE) AS Popularity, CAST(Year AS DOUBLE) AS Year, CAST(danceability AS DOUBLE) AS danceability, CAST(energy AS DOUBLE) AS energy, CAST(key AS DOUBLE) AS key, CAST(loudness AS DOUBLE) AS loudness, CAST(mode AS DOUBLE) AS mode, CAST(speechiness AS DOUBLE) AS speechiness, CAST(acousticness AS DOUBLE) AS acousticness, CAST(instrumentalness AS DOUBLE) AS instrumentalness, CAST(liveness AS DOUBLE) AS liveness, CAST(valence AS DOUBLE) AS valence, CAST(tempo AS DOUBLE) AS tempo
  FROM prepared WHERE Year IS NOT NULL
),
v AS (UNPIVOT base ON Gender, Popularity, Year, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo INTO NAME col VALUE val),
pairs AS (
  SELECT a.col AS col_a, b.col AS col_b, corr(a.val, b.val) AS c, stddev_pop(a.val) AS sa, stddev_pop(b.val) AS sb, count(*) AS n
  FROM v a JOIN v b ON a.rid = b.rid GROUP BY a.col, b.col
),
names AS (SELECT unnest(['Gender', 'Popularity', 'Year', 'danceability', 'energy', 'key', 'loudness', 'mode', 'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo']) AS col)
SELECT x.col AS col_a, y.col AS col_b,
       CASE WHEN x.col = y.col THEN 1.0 WHEN p.n >= 2 AND p.sa > 0 AND p.sb > 0 THEN p.c END AS corr
FROM names x JOIN names y ON true LEFT JOIN pairs p ON p.col_a = x.col AND p.col_b = y.col
