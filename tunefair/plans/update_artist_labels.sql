WITH versions AS (
    SELECT record_id, name, gender, last_updated, CAST(NULL AS BIGINT) AS update_id FROM artist_records
    UNION ALL SELECT record_id, name, gender, last_updated, update_id FROM artist_updates
), newest AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY last_updated DESC, update_id DESC NULLS LAST) = 1
), old AS (
    SELECT name, min(gender) AS gender FROM artist_records WHERE gender IN ('Female', 'Male') GROUP BY name HAVING min(gender) = max(gender)
), new AS (
    SELECT name, min(gender) AS gender FROM newest WHERE gender IN ('Female', 'Male') GROUP BY name HAVING min(gender) = max(gender)
)
SELECT CASE WHEN old.gender IS NULL THEN new.name ELSE old.name END AS name, old.gender AS old_gender, new.gender AS new_gender
FROM old FULL JOIN new ON old.name IS NOT DISTINCT FROM new.name
WHERE old.gender IS DISTINCT FROM new.gender
