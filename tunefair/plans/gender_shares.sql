WITH {catalog_chain}
SELECT Gender, count(DISTINCT Artist) AS artists, count(*) AS tracks, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS track_share
FROM tracks GROUP BY Gender
