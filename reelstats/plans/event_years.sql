-- Every rating with a representable time and its calendar year in Europe/Rome.
SELECT user_id, movie_id, rating, ts,
       CAST(year(timezone('Europe/Rome', to_timestamp(ts))) AS INTEGER) AS year
FROM movie_ratings WHERE ts BETWEEN -62135596800 AND 253402300799
