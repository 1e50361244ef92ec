SELECT shard, count(*) AS tracks, count(DISTINCT Artist) AS artists,
       count(DISTINCT Artist) FILTER (WHERE Gender = 'Female') AS female_artists,
       count(DISTINCT Artist) FILTER (WHERE Gender = 'Male') AS male_artists
FROM track_hits GROUP BY ROLLUP (shard)
