-- Yearly ratings plus tags per movie and their running total.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), t AS (
  SELECT user_id, movie_id, tag, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_tags
  WHERE movie_id IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
), a AS (
  SELECT movie_id, year, count(*) AS tot
  FROM (SELECT movie_id, year FROM r UNION ALL SELECT movie_id, year FROM t) GROUP BY 1, 2)
SELECT movie_id, year, tot,
       CAST(sum(tot) OVER (PARTITION BY movie_id ORDER BY year) AS BIGINT) AS running_tot
FROM a
