SELECT record_id, name, gender, CAST(len(aliases) AS INTEGER) AS n_aliases FROM artist_records
