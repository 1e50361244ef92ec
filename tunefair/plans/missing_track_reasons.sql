WITH {catalog_chain}, conflicts AS (
    SELECT name FROM artist_records WHERE gender IN ('Female', 'Male') GROUP BY name HAVING min(gender) <> max(gender)
)
SELECT h.SongId AS SongID, CASE
    WHEN bool_or(h.SongId IN (SELECT SongID FROM catalog)) AND bool_or(h.SongId IN (SELECT SongID FROM features)) THEN 'incomplete'
    WHEN bool_or(h.SongId IN (SELECT SongID FROM catalog)) THEN 'no_features'
    WHEN bool_or(h.Artist IN (SELECT name FROM conflicts WHERE name IS NOT NULL)) THEN 'conflict'
    ELSE 'unlabelled' END AS reason
FROM track_hits h WHERE h.SongId NOT IN (SELECT SongID FROM prepared) GROUP BY h.SongId
