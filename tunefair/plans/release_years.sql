WITH items AS (
  SELECT response_id, query, unnest(tracks.items) AS item, generate_subscripts(tracks.items, 1) AS item_pos
  FROM search_responses
  WHERE error IS NULL AND tracks IS NOT NULL
)
SELECT item.album.release_date AS release_date, split_part(item.album.release_date, '-', 1) AS year_text,
       CASE WHEN regexp_full_match(split_part(item.album.release_date, '-', 1), '[0-9]+') THEN TRY_CAST(split_part(item.album.release_date, '-', 1) AS INTEGER) END AS year, count(*) AS hits
FROM items WHERE item.album.release_date IS NOT NULL GROUP BY item.album.release_date
