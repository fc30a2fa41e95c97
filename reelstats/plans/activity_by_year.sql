-- Ratings plus tags per movie and year.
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
  SELECT movie_id, year, count(*) FILTER (WHERE src = 'r') AS ratings,
         count(*) FILTER (WHERE src = 't') AS tags, count(*) AS tot
  FROM (SELECT movie_id, year, 'r' AS src FROM r UNION ALL SELECT movie_id, year, 't' FROM t)
  GROUP BY movie_id, year
)
SELECT movie_id, year, ratings, tags, tot FROM act
