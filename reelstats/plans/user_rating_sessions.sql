-- Rating sessions per user, split at gaps of more than 1800 seconds.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), s AS (
  SELECT user_id, ts,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS st
  FROM r
), n AS (SELECT user_id, ts, sum(st) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS ratings
FROM n GROUP BY user_id, sid
