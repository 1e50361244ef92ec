SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, count(*) AS calls,
       count(*) FILTER (WHERE error IS NOT NULL OR tracks IS NULL) AS failures, count(DISTINCT query) AS queries
FROM search_responses GROUP BY 1
