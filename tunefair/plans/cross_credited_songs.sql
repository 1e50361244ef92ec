WITH {catalog_chain}
SELECT SongID, count(DISTINCT Artist) AS artists, count(*) AS "rows",
       bool_or(Gender = 'Female') AND bool_or(Gender = 'Male') AS both_genders
FROM tracks GROUP BY SongID HAVING count(DISTINCT Artist) >= 2
