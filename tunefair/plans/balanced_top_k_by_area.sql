WITH {catalog_chain},
areas AS (
  SELECT name, CASE WHEN min(area) = max(area) THEN min(area) END AS area
  FROM artist_records WHERE area IS NOT NULL GROUP BY name
),
placed AS (
  SELECT a.area, p.SongID, p.Artist, p.Gender, p.Popularity,
         row_number() OVER (PARTITION BY a.area, p.Gender ORDER BY p.Popularity DESC, p.SongID) AS gr
  FROM prepared p JOIN areas a ON p.Artist = a.name
  WHERE a.area IS NOT NULL AND p.Gender IS NOT NULL AND p.Popularity IS NOT NULL
)
SELECT area, CAST(rnk AS INTEGER) AS rank, SongID, Artist, Gender, Popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY gr, Popularity DESC, SongID) AS rnk FROM placed)
WHERE rnk <= 10
