WITH items AS (
  SELECT response_id, query, unnest(tracks.items) AS item, generate_subscripts(tracks.items, 1) AS item_pos
  FROM search_responses
  WHERE error IS NULL AND tracks IS NOT NULL
)
SELECT response_id, query, CAST(item_pos AS INTEGER) AS item_pos, item.id AS SongID, item.popularity AS popularity,
       item.album.release_date AS release_date, CAST(len(item.artists) AS INTEGER) AS n_credits, item.artists[1].name AS first_credit
FROM items
