WITH {catalog_chain}
SELECT Year, Gender, count(*) AS tracks, avg(Popularity) AS mean_popularity,
       CAST(count(*) FILTER (WHERE Popularity = 0) AS DOUBLE) / count(*) AS zero_share
FROM prepared GROUP BY Year, Gender
