-- Each year's top 10 movies by ratings plus tags, with ties kept.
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
), top AS (
  SELECT movie_id, year, tot FROM (SELECT *, rank() OVER (PARTITION BY year ORDER BY tot DESC) AS rnk FROM act) WHERE rnk <= 10
), c AS (SELECT movie_id, title FROM movie_catalog WHERE title IS NOT NULL AND genres IS NOT NULL)
SELECT year, list({'tot': tot, 'title': title} ORDER BY tot DESC, title DESC) AS movies
FROM top JOIN c USING (movie_id)
GROUP BY year ORDER BY year
