-- Counted tag events per movie and year.
WITH t AS (
  SELECT user_id, movie_id, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_tags
  WHERE movie_id IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
)
SELECT movie_id, year, count(*) AS num FROM t GROUP BY movie_id, year
