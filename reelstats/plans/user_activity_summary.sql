-- Per user: rating and tag rows, mean rating and the span of valid times.
WITH r AS (
  SELECT user_id, count(*) AS ratings, avg(rating) FILTER (WHERE NOT isnan(rating)) AS avg_rating,
         min(ts) FILTER (WHERE ts BETWEEN -62135596800 AND 253402300799) AS f,
         max(ts) FILTER (WHERE ts BETWEEN -62135596800 AND 253402300799) AS l
  FROM movie_ratings GROUP BY 1
), t AS (
  SELECT user_id, count(*) AS tags,
         min(ts) FILTER (WHERE ts BETWEEN -62135596800 AND 253402300799) AS f,
         max(ts) FILTER (WHERE ts BETWEEN -62135596800 AND 253402300799) AS l
  FROM movie_tags GROUP BY 1
)
SELECT user_id, coalesce(r.ratings, 0) AS ratings, coalesce(t.tags, 0) AS tags, r.avg_rating,
       CASE WHEN r.f IS NULL THEN t.f WHEN t.f IS NULL THEN r.f ELSE least(r.f, t.f) END AS first_ts,
       CASE WHEN r.l IS NULL THEN t.l WHEN t.l IS NULL THEN r.l ELSE greatest(r.l, t.l) END AS last_ts
FROM r FULL JOIN t USING (user_id)
