-- Each user's latest rating of each movie (greatest ts, then greatest rating).
SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
  FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799)
WHERE rn = 1
