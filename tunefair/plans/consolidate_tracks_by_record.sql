WITH labels AS (
    SELECT name, min(gender) AS gender FROM artist_records WHERE gender IN ('Female', 'Male') GROUP BY name HAVING min(gender) = max(gender)
), linked AS (
    SELECT c.SongId, c.credit, min(r.gender) AS gender FROM track_credits c JOIN artist_records r ON c.record_id = r.record_id
    WHERE r.gender IN ('Female', 'Male') GROUP BY c.SongId, c.credit HAVING min(r.gender) = max(r.gender)
)
SELECT h.Artist, coalesce(k.gender, l.gender) AS Gender, h.SongId AS SongID, h.Popularity, h.Year, CASE WHEN k.gender IS NULL THEN 'name' ELSE 'record' END AS labelled_by
FROM track_hits h LEFT JOIN linked k ON h.SongId = k.SongId AND h.Artist = k.credit LEFT JOIN labels l ON h.Artist = l.name
WHERE coalesce(k.gender, l.gender) IS NOT NULL
