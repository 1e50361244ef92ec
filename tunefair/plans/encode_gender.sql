SELECT record_id, gender, CAST(CASE WHEN gender = 'Female' THEN 1 WHEN gender = 'Male' THEN 0 END AS INTEGER) AS gender_code
FROM artist_records
