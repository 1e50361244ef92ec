WITH {catalog_chain},
bands AS (SELECT * FROM (VALUES ('=0', 1), ('<10', 2), ('>10', 3), ('>80', 4)) AS b(band, b_no)),
groups AS (SELECT * FROM (VALUES ('Female'), ('Male'), ('all')) AS g(g))
SELECT b.band, g.g AS Gender,
       (SELECT count(*) FROM tracks t
        WHERE (g.g = 'all' OR t.Gender = g.g)
          AND CASE b.b_no WHEN 1 THEN t.Popularity = 0 WHEN 2 THEN t.Popularity < 10
                          WHEN 3 THEN t.Popularity > 10 ELSE t.Popularity > 80 END) AS tracks
FROM bands b JOIN groups g ON true
