-- Pairs rated at two or more times with their first and latest rating.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
)
SELECT user_id, movie_id, count(*) AS ratings,
       arg_min(rating, (ts, rating)) AS first_rating, arg_max(rating, (ts, rating)) AS last_rating
FROM r GROUP BY 1, 2 HAVING count(DISTINCT ts) >= 2
