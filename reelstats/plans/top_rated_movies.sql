-- The 20 best averages among movies with at least 50 counted ratings.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), m AS (
  SELECT movie_id, count(*) AS ratings, avg(rating) AS avg_rating
  FROM r WHERE NOT isnan(rating) GROUP BY 1 HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, ratings, avg_rating
FROM m ORDER BY avg_rating DESC, movie_id LIMIT 20
