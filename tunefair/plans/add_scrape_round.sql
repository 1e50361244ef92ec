WITH old AS (
    WITH track_hits AS (SELECT * FROM main.track_hits WHERE shard < (SELECT max(shard) FROM main.track_hits)), {catalog_chain}
    SELECT * FROM prepared
), new AS (
    WITH {catalog_chain}
    SELECT * FROM prepared
)
SELECT CASE WHEN old.SongID IS NULL THEN 'added' ELSE 'changed' END AS change, new.*
FROM new LEFT JOIN old ON old.SongID = new.SongID WHERE old.SongID IS NULL OR old IS DISTINCT FROM new
