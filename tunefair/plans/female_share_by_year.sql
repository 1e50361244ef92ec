WITH {catalog_chain}
SELECT Year, count(*) AS tracks, count(*) FILTER (WHERE Gender = 1) AS female, CAST(count(*) FILTER (WHERE Gender = 1) AS DOUBLE) / count(*) AS female_share
FROM prepared GROUP BY Year
