-- Distinct and first-time active users per UTC month.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), t AS (
  SELECT user_id, movie_id, tag, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_tags
  WHERE movie_id IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
), e AS (
  SELECT user_id, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month
  FROM (SELECT user_id, ts FROM r UNION ALL SELECT user_id, ts FROM t)
), f AS (SELECT user_id, min(month) AS month FROM e GROUP BY 1)
SELECT month, count(DISTINCT user_id) AS users,
       coalesce((SELECT count(*) FROM f WHERE f.month = e.month), 0) AS new_users
FROM e GROUP BY month
