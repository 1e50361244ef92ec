SELECT name, min(gender) AS gender FROM artist_records
WHERE gender IN ('Female', 'Male') GROUP BY name HAVING min(gender) = max(gender)
