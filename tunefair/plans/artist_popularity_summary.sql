WITH {catalog_chain}
SELECT Artist, min(Gender) AS Gender, count(*) AS tracks, avg(Popularity) AS mean_popularity, max(Popularity) AS max_popularity,
       CAST(count(*) FILTER (WHERE Popularity = 0) AS DOUBLE) / count(*) AS zero_share, min(Year) AS first_year, max(Year) AS last_year
FROM prepared GROUP BY Artist
