SELECT name, count(*) FILTER (WHERE gender = 'Female') AS female_records,
       count(*) FILTER (WHERE gender = 'Male') AS male_records, count(*) AS records
FROM artist_records GROUP BY name
HAVING count(*) FILTER (WHERE gender = 'Female') > 0 AND count(*) FILTER (WHERE gender = 'Male') > 0
