SELECT record_id, name, gender FROM artist_records WHERE gender IN ('Female', 'Male')
