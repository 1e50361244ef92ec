WITH {catalog_chain},
r AS (
  SELECT Year, SongID, Gender, Popularity,
         row_number() OVER (PARTITION BY Year, Gender ORDER BY Popularity DESC, SongID) AS gr
  FROM prepared WHERE Year IS NOT NULL AND Gender IS NOT NULL AND Popularity IS NOT NULL
)
SELECT Year, CAST(rnk AS INTEGER) AS rank, SongID, Gender, Popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY Year ORDER BY gr, Popularity DESC, SongID) AS rnk FROM r)
WHERE rnk <= 10
