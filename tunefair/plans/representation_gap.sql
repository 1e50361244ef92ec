WITH {catalog_chain},
bands AS (SELECT * FROM (VALUES ('=0', 1), ('<10', 2), ('>10', 3), ('>80', 4)) AS b(band, b_no)),
overall AS (SELECT CAST(count(*) FILTER (WHERE Gender = 1) AS DOUBLE) / count(*) AS overall_share FROM prepared),
per AS (
  SELECT b.band,
         (SELECT count(*) FROM prepared p WHERE CASE b.b_no WHEN 1 THEN p.Popularity = 0 WHEN 2 THEN p.Popularity < 10
                                                   WHEN 3 THEN p.Popularity > 10 ELSE p.Popularity > 80 END) AS tracks,
         (SELECT count(*) FROM prepared p WHERE p.Gender = 1 AND CASE b.b_no WHEN 1 THEN p.Popularity = 0 WHEN 2 THEN p.Popularity < 10
                                                   WHEN 3 THEN p.Popularity > 10 ELSE p.Popularity > 80 END) AS female
  FROM bands b
)
SELECT band, tracks, female, CASE WHEN tracks > 0 THEN CAST(female AS DOUBLE) / tracks END AS female_share, overall_share,
       CASE WHEN tracks > 0 THEN CAST(female AS DOUBLE) / tracks - overall_share END AS gap
FROM per JOIN overall ON true
