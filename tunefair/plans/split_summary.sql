WITH {catalog_chain},
parts AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) AS t(split))
SELECT p.split, count(s.SongID) AS tracks, count(s.SongID) FILTER (WHERE s.Gender = 1) AS female,
       CASE WHEN count(s.SongID) > 0 THEN CAST(count(s.SongID) FILTER (WHERE s.Gender = 1) AS DOUBLE) / count(s.SongID) END AS female_share
FROM parts p LEFT JOIN split s ON s.split = p.split GROUP BY p.split
