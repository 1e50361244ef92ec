SELECT SongId, min(Gender) AS Gender FROM track_hits WHERE Gender IS NOT NULL
GROUP BY SongId HAVING min(Gender) = max(Gender)
