-- Rating counts and tag counts per movie and year, both kept.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), t AS (
  SELECT user_id, movie_id, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_tags
  WHERE movie_id IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
)
SELECT movie_id, year, count(*) AS num FROM r GROUP BY 1, 2
UNION ALL
SELECT movie_id, year, count(*) AS num FROM t GROUP BY 1, 2
