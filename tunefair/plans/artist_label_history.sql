WITH deliveries AS (
    SELECT CAST(NULL AS INT) AS delivery, -1 AS upto UNION ALL SELECT DISTINCT delivery, delivery FROM artist_updates
), versions AS (
    SELECT record_id, name, gender, last_updated, CAST(NULL AS BIGINT) AS update_id, -1 AS since FROM artist_records
    UNION ALL SELECT record_id, name, gender, last_updated, update_id, delivery FROM artist_updates
), snapshots AS (
    SELECT delivery, upto, v.* FROM deliveries JOIN versions v ON since <= upto
    QUALIFY row_number() OVER (PARTITION BY upto, record_id ORDER BY last_updated DESC, update_id DESC NULLS LAST) = 1
), names AS (
    SELECT upto, name, count(*) FILTER (gender = 'Female') AS f, count(*) FILTER (gender = 'Male') AS m FROM snapshots GROUP BY upto, name
), per_name AS (
    SELECT upto, count(*) FILTER (f > 0 AND m = 0) AS female_names, count(*) FILTER (m > 0 AND f = 0) AS male_names, count(*) FILTER (f > 0 AND m > 0) AS conflicts FROM names GROUP BY upto
), per_record AS (
    SELECT delivery, upto, max(last_updated) AS snapshot_at, count(*) AS records, count(*) FILTER (gender IS NULL OR gender NOT IN ('Female', 'Male')) AS lost_records FROM snapshots GROUP BY delivery, upto
)
SELECT delivery, snapshot_at, records, female_names, male_names, conflicts, lost_records FROM per_record JOIN per_name USING (upto)
