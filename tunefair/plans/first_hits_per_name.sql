WITH paged AS (
  SELECT response_id, query, unnest(tracks.items[1:10]) AS item, generate_subscripts(tracks.items[1:10], 1) AS item_pos
  FROM search_responses WHERE error IS NULL AND tracks IS NOT NULL
)
SELECT response_id, query, CAST(item_pos AS INTEGER) AS item_pos, item.id AS SongID FROM paged
