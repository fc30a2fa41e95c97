-- Ratings, tags and distinct users per UTC day.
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
SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE k = 'r') AS ratings, count(*) FILTER (WHERE k = 't') AS tags,
       count(DISTINCT user_id) AS users
FROM (SELECT user_id, ts, 'r' AS k FROM r UNION ALL SELECT user_id, ts, 't' FROM t)
GROUP BY 1
