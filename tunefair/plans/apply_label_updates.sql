WITH old AS (
    WITH {catalog_chain}
    SELECT * FROM prepared
), new AS (
    WITH artist_records AS (
        SELECT * FROM (
            SELECT record_id, name, gender, last_updated, CAST(NULL AS BIGINT) AS update_id FROM main.artist_records
            UNION ALL SELECT record_id, name, gender, last_updated, update_id FROM artist_updates
        ) QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY last_updated DESC, update_id DESC NULLS LAST) = 1
    ), {catalog_chain}
    SELECT * FROM prepared
)
SELECT CASE WHEN old.SongID IS NULL THEN 'added' WHEN new.SongID IS NULL THEN 'removed' ELSE 'changed' END AS change, old.Gender AS old_gender,
    new.* EXCLUDE (SongID, Popularity, Year, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo),
    coalesce(new.SongID, old.SongID) AS SongID, new.* EXCLUDE (Artist, Gender, SongID)
FROM new FULL JOIN old ON old.SongID = new.SongID WHERE old.SongID IS NULL OR new.SongID IS NULL OR old IS DISTINCT FROM new
