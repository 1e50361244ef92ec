WITH {catalog_chain},
r AS (
  SELECT SongID, Artist, Gender, Popularity,
         row_number() OVER (PARTITION BY Gender ORDER BY Popularity DESC, SongID) AS gr
  FROM prepared WHERE Gender IS NOT NULL AND Popularity IS NOT NULL
)
SELECT CAST(rnk AS INTEGER) AS rank, SongID, Artist, Gender, Popularity FROM (
  SELECT *, row_number() OVER (ORDER BY gr, Popularity DESC, SongID) AS rnk FROM r)
WHERE rnk <= 100
