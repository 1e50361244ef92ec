WITH {catalog_chain}
SELECT Year, count(DISTINCT Artist) AS artists, count(DISTINCT Artist) FILTER (WHERE Gender = 1) AS female_artists,
       CAST(count(DISTINCT Artist) FILTER (WHERE Gender = 1) AS DOUBLE) / count(DISTINCT Artist) AS female_artist_share
FROM prepared GROUP BY Year
