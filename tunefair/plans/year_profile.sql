WITH {catalog_chain},
y AS (SELECT CASE WHEN regexp_full_match(Year, '[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS year FROM tracks)
SELECT min(year) AS first_year, max(year) AS last_year, count(*) FILTER (WHERE year = 0) AS year_zero,
       count(*) FILTER (WHERE year IS NULL) AS unparsed, count(*) FILTER (WHERE year >= 2006) AS recent,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE year >= 2006) AS DOUBLE) / count(*) END AS recent_share
FROM y
