WITH ids AS (SELECT DISTINCT SongId FROM track_hits),
numbered AS (SELECT SongId, row_number() OVER (ORDER BY SongId) AS position FROM ids)
SELECT CAST((position - 1) // 50 AS BIGINT) AS batch_no, list(SongId ORDER BY SongId) AS song_ids, CAST(count(*) AS INTEGER) AS n_ids
FROM numbered GROUP BY 1
