WITH y AS (SELECT CASE WHEN regexp_full_match(Year, '[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS year FROM track_hits),
c AS (SELECT year, count(*) AS "rows" FROM y GROUP BY year),
r AS (SELECT year, "rows", sum("rows") OVER (ORDER BY year NULLS FIRST) - "rows" AS less, sum("rows") OVER () AS n FROM c)
SELECT year, "rows", CASE WHEN n > 1 THEN CAST(less AS DOUBLE) / (n - 1) ELSE 0.0 END AS percent_rank FROM r
