WITH items AS (
  SELECT response_id, query, unnest(tracks.items) AS item, generate_subscripts(tracks.items, 1) AS item_pos
  FROM search_responses
  WHERE error IS NULL AND tracks IS NOT NULL
)
SELECT response_id, CAST(item_pos AS INTEGER) AS item_pos, query, item.id AS SongID,
       list_filter(item.artists, lambda a: coalesce(contains(a.name, query), false))[1].name AS credit
FROM items WHERE coalesce(list_bool_or(list_transform(item.artists, lambda a: coalesce(contains(a.name, query), false))), false) AND NOT coalesce(list_bool_or(list_transform(item.artists, lambda a: coalesce(a.name = query, false))), false)
