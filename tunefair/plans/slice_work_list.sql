WITH labels AS (
  SELECT name, min(gender) AS gender FROM artist_records
  WHERE gender IN ('Female', 'Male') GROUP BY name HAVING min(gender) = max(gender)
),
numbered AS (SELECT row_number() OVER (ORDER BY name NULLS FIRST) AS position, name, gender, count(*) OVER () AS n FROM labels)
SELECT position, name, gender FROM numbered WHERE position > n // 2
