WITH {catalog_chain},
stats AS (
  SELECT Artist, min(Gender) AS Gender, count(*) AS tracks, avg(Popularity) AS mean_popularity
  FROM prepared GROUP BY Artist HAVING count(*) >= 5
)
SELECT Gender, CAST(rnk AS INTEGER) AS rank, Artist, tracks, mean_popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY Gender ORDER BY mean_popularity DESC, tracks DESC, Artist) AS rnk FROM stats)
WHERE rnk <= 10
