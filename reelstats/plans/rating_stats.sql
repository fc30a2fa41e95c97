-- Per movie and year: sum and count of counted ratings.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
)
SELECT movie_id, year, sum(rating) AS rating_sum, count(*) AS num
FROM r GROUP BY movie_id, year
