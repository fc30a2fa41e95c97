-- Every rating with a representable time and its UTC calendar year.
SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
FROM movie_ratings WHERE ts BETWEEN -62135596800 AND 253402300799
