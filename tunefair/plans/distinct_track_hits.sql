SELECT DISTINCT * FROM track_hits
