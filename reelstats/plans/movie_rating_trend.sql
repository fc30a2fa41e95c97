-- Yearly mean rating per movie and its change from the previous rated year.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), y AS (
  SELECT movie_id, year, count(*) AS ratings, avg(rating) AS avg_rating
  FROM r WHERE NOT isnan(rating) GROUP BY 1, 2)
SELECT movie_id, year, ratings, avg_rating,
       lag(year) OVER w AS prev_year, avg_rating - lag(avg_rating) OVER w AS change
FROM y WINDOW w AS (PARTITION BY movie_id ORDER BY year)
