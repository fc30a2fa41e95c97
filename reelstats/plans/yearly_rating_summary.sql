-- Ratings, distinct raters and movies, and mean rating per UTC year.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
)
SELECT year, count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       avg(rating) FILTER (WHERE NOT isnan(rating)) AS avg_rating
FROM r GROUP BY year
