-- Weeks in which at least 5 users rated a movie a star or more off its earlier mean.
WITH r AS (
  SELECT movie_id, user_id, rating, CAST(date_trunc('week', make_timestamp(ts * 1000000)) AS DATE) AS week_start
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND isfinite(rating) AND ts BETWEEN -62135596800 AND 253402300799
), w AS (
  SELECT movie_id, week_start, count(DISTINCT user_id) AS users, count(*) AS ratings, sum(rating) AS total
  FROM r GROUP BY movie_id, week_start
), b AS (
  SELECT movie_id, week_start, users, ratings, total / ratings AS avg_rating,
         sum(total) OVER earlier / sum(ratings) OVER earlier AS avg_before
  FROM w
  WINDOW earlier AS (PARTITION BY movie_id ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * FROM b WHERE users >= 5 AND abs(avg_rating - avg_before) >= 1 - 1e-6
