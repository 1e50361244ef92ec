WITH ok AS (
  SELECT query, CAST(coalesce(len(tracks.items), 0) AS INTEGER) AS hits FROM search_responses
  WHERE error IS NULL AND tracks IS NOT NULL
)
SELECT hits, count(*) AS responses, count(DISTINCT query) AS names FROM ok GROUP BY hits
