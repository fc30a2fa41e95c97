-- The first 10 activity rows of each year, ties by lower movie id.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), t AS (
  SELECT user_id, movie_id, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_tags
  WHERE movie_id IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
), act AS (
  SELECT movie_id, year, count(*) AS tot
  FROM (SELECT movie_id, year FROM r UNION ALL SELECT movie_id, year FROM t)
  GROUP BY movie_id, year
)
SELECT movie_id, year, tot, rank FROM (
  SELECT movie_id, year, tot,
         CAST(row_number() OVER (PARTITION BY year ORDER BY tot DESC, movie_id) AS INTEGER) AS rank FROM act)
WHERE rank <= 10
