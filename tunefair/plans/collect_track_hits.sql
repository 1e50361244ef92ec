WITH items AS (
  SELECT response_id, query, unnest(tracks.items) AS item, generate_subscripts(tracks.items, 1) AS item_pos
  FROM search_responses
  WHERE error IS NULL AND tracks IS NOT NULL
),
labels AS (
  SELECT name, min(gender) AS gender FROM artist_records
  WHERE gender IN ('Female', 'Male') GROUP BY name HAVING min(gender) = max(gender)
),
paged AS (
  SELECT response_id, query, unnest(tracks.items[1:50]) AS item, generate_subscripts(tracks.items[1:50], 1) AS item_pos
  FROM search_responses
  WHERE error IS NULL AND tracks IS NOT NULL
),
hits AS (
  SELECT p.response_id, CAST(p.item_pos AS INTEGER) AS item_pos, p.query AS Artist, l.gender AS Gender,
         p.item.id AS SongId, p.item.popularity AS Popularity, split_part(p.item.album.release_date, '-', 1) AS Year
  FROM paged p JOIN labels l ON p.query = l.name
  WHERE coalesce(list_bool_or(list_transform(p.item.artists, lambda a: coalesce(contains(a.name, p.query), false))), false)
)
SELECT * FROM hits
