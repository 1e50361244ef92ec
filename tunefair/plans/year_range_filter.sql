SELECT * FROM track_hits WHERE CASE WHEN regexp_full_match(Year, '[0-9]+') THEN TRY_CAST(Year AS INTEGER) END > 2005 AND CASE WHEN regexp_full_match(Year, '[0-9]+') THEN TRY_CAST(Year AS INTEGER) END <= 2015
