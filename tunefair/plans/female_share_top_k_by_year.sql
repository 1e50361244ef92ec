WITH {catalog_chain},
ranked AS (
  SELECT Year, Gender, row_number() OVER (PARTITION BY Year ORDER BY Popularity DESC, SongID) AS r
  FROM prepared WHERE Year IS NOT NULL
),
top AS (SELECT Year, count(*) AS top_rows, count(*) FILTER (WHERE Gender = 1) AS female FROM ranked WHERE r <= 100 GROUP BY Year),
yr AS (SELECT Year, CAST(count(*) FILTER (WHERE Gender = 1) AS DOUBLE) / count(*) AS year_share FROM prepared WHERE Year IS NOT NULL GROUP BY Year)
SELECT top.Year, top_rows, female, CAST(female AS DOUBLE) / top_rows AS female_share, year_share
FROM top JOIN yr ON top.Year = yr.Year
