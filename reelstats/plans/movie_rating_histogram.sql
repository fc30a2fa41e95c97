-- Ratings per movie at each half-star value.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
)
SELECT movie_id, rating, count(*) AS num FROM r
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
GROUP BY 1, 2
