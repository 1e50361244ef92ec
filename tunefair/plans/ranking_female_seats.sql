WITH {catalog_chain},
r AS (
  SELECT SongID, Gender, Popularity,
         row_number() OVER (PARTITION BY Gender ORDER BY Popularity DESC, SongID) AS gr
  FROM prepared WHERE Gender IS NOT NULL AND Popularity IS NOT NULL
),
plain AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY Popularity DESC, SongID) AS rnk FROM prepared) WHERE rnk <= 100
),
balanced AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY gr, Popularity DESC, SongID) AS rnk FROM r) WHERE rnk <= 100
),
flagged AS (SELECT *, (Gender = 1 AND gr <= 50) AS reserved FROM r),
held AS (SELECT count(*) AS n FROM flagged WHERE reserved),
filled AS (
  SELECT f.* FROM (
    SELECT *, row_number() OVER (ORDER BY Popularity DESC, SongID) AS fill FROM flagged WHERE NOT reserved) f, held
  WHERE f.fill <= 100 - held.n
),
seated AS (
  SELECT Gender, Popularity FROM flagged WHERE reserved
  UNION ALL
  SELECT Gender, Popularity FROM filled
)
SELECT 'top_k' AS ranking, count(*) AS seats, count(*) FILTER (WHERE Gender = 1) AS female_seats, avg(Popularity) AS mean_popularity FROM plain
UNION ALL
SELECT 'balanced', count(*), count(*) FILTER (WHERE Gender = 1), avg(Popularity) FROM balanced
UNION ALL
SELECT 'reserved', count(*), count(*) FILTER (WHERE Gender = 1), avg(Popularity) FROM seated
