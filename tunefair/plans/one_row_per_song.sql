SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY SongId ORDER BY Artist NULLS FIRST, Gender NULLS FIRST, Popularity NULLS FIRST,
                                                         Year NULLS FIRST, shard NULLS FIRST) AS rn
  FROM track_hits)
WHERE rn = 1
