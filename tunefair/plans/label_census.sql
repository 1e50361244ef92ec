WITH labels AS (
  SELECT name, min(gender) AS gender FROM artist_records
  WHERE gender IN ('Female', 'Male') GROUP BY name HAVING min(gender) = max(gender)
)
SELECT 'Female' AS label, (SELECT count(*) FROM artist_records WHERE gender = 'Female') AS records,
       (SELECT count(*) FROM labels WHERE gender = 'Female') AS names
UNION ALL
SELECT 'Male', (SELECT count(*) FROM artist_records WHERE gender = 'Male'), (SELECT count(*) FROM labels WHERE gender = 'Male')
UNION ALL
SELECT 'lost', (SELECT count(*) FROM artist_records WHERE gender IS NULL OR gender NOT IN ('Female', 'Male')), 0
