WITH {catalog_chain}
SELECT CAST(least(floor(Popularity / 10) * 10, 90) AS INTEGER) AS band_lo, count(*) AS tracks, count(*) FILTER (WHERE Gender = 1) AS female,
       CAST(count(*) FILTER (WHERE Gender = 1) AS DOUBLE) / count(*) AS female_share
FROM prepared WHERE Popularity IS NOT NULL GROUP BY 1
