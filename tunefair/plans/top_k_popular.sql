WITH {catalog_chain}
SELECT CAST(rnk AS INTEGER) AS rank, SongID, Artist, Gender, Popularity FROM (
  SELECT *, row_number() OVER (ORDER BY Popularity DESC, SongID) AS rnk FROM prepared)
WHERE rnk <= 100
