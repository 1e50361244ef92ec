WITH versions AS (
    SELECT record_id, name, sort_name, gender, aliases, last_updated, CAST(NULL AS BIGINT) AS update_id FROM artist_records
    UNION ALL SELECT record_id, name, sort_name, gender, aliases, last_updated, update_id FROM artist_updates
), used AS (
    SELECT name, sort_name, gender, list_filter(coalesce(aliases, []), lambda a: a IS NOT NULL) AS aliases FROM (
        SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY last_updated DESC, update_id DESC NULLS LAST) = 1
    ) WHERE gender IN ('Female', 'Male')
), sides AS (
    SELECT name, gender, bool_and(sort_name IS NOT NULL) AS all_sorted, bool_and(len(aliases) > 0) AS all_aliased,
        list_sort(coalesce(list(DISTINCT sort_name) FILTER (sort_name IS NOT NULL), [])) AS sort_names, list_sort(list_distinct(flatten(list(aliases)))) AS aliases
    FROM used GROUP BY name, gender
), told AS (
    SELECT f.name, f.all_sorted AND m.all_sorted AND NOT list_has_any(f.sort_names, m.sort_names) AS by_sort_name,
        f.all_aliased AND m.all_aliased AND NOT list_has_any(f.aliases, m.aliases) AS by_alias
    FROM sides f JOIN sides m ON f.name IS NOT DISTINCT FROM m.name AND f.gender = 'Female' AND m.gender = 'Male'
)
SELECT s.name, s.gender, by_sort_name, by_alias, sort_names, aliases
FROM sides s JOIN told ON s.name IS NOT DISTINCT FROM told.name WHERE by_sort_name OR by_alias
