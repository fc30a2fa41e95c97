-- First and last counted event of each movie, with rating and tag counts.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), t AS (
  SELECT user_id, movie_id, tag, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_tags
  WHERE movie_id IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
)
SELECT movie_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE k = 'r') AS ratings, count(*) FILTER (WHERE k = 't') AS tags
FROM (SELECT movie_id, ts, 'r' AS k FROM r UNION ALL SELECT movie_id, ts, 't' FROM t)
GROUP BY movie_id
