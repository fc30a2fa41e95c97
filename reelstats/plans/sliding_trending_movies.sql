-- The 5 most rated movies (ties kept) of every 7-day window sliding by one day.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), d AS (SELECT movie_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS n FROM r GROUP BY 1, 2),
w AS (
  SELECT CAST(day - CAST(i AS INTEGER) AS DATE) AS window_start, movie_id, sum(n) AS ratings
  FROM d, range(0, 7) tbl(i) GROUP BY 1, 2
)
SELECT window_start, movie_id, ratings, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY window_start ORDER BY ratings DESC) AS INTEGER) AS rank FROM w)
WHERE rank <= 5
