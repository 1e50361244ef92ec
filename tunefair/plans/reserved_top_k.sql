WITH {catalog_chain},
r AS (
  SELECT SongID, Gender, Popularity,
         row_number() OVER (PARTITION BY Gender ORDER BY Popularity DESC, SongID) AS gr
  FROM prepared WHERE Gender IS NOT NULL AND Popularity IS NOT NULL
),
flagged AS (SELECT *, (Gender = 1 AND gr <= 50) AS reserved FROM r),
held AS (SELECT count(*) AS n FROM flagged WHERE reserved),
filled AS (
  SELECT f.* FROM (
    SELECT *, row_number() OVER (ORDER BY Popularity DESC, SongID) AS fill FROM flagged WHERE NOT reserved) f, held
  WHERE f.fill <= 100 - held.n
),
picked AS (
  SELECT SongID, Gender, Popularity, reserved FROM flagged WHERE reserved
  UNION ALL
  SELECT SongID, Gender, Popularity, reserved FROM filled
)
SELECT CAST(row_number() OVER (ORDER BY Popularity DESC, SongID) AS INTEGER) AS rank, SongID, Gender, Popularity, reserved
FROM picked
