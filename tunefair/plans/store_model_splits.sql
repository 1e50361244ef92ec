WITH {catalog_chain},
parts AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) AS t(split))
SELECT p.split, count(s.SongID) AS "rows", count(s.SongID) FILTER (WHERE s.Gender = 1) AS female_rows,
       min(s.Year) AS min_year, max(s.Year) AS max_year
FROM parts p LEFT JOIN split s ON s.split = p.split GROUP BY p.split
