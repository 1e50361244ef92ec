SELECT artist_type, count(*) AS records,
       count(*) FILTER (WHERE gender = 'Female') AS female,
       count(*) FILTER (WHERE gender = 'Male') AS male,
       count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('Female', 'Male')) AS lost,
       CAST(count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('Female', 'Male')) AS DOUBLE) / count(*) AS lost_share
FROM artist_records GROUP BY artist_type
