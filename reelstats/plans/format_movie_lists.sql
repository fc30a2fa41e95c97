-- Each year's list cut at 10 (ties by lower movie id) rendered as text.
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
  SELECT movie_id, year, count(*) AS tot
  FROM (SELECT movie_id, year FROM r UNION ALL SELECT movie_id, year FROM t)
  GROUP BY movie_id, year
), cut AS (
  SELECT movie_id, year, tot FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY tot DESC, movie_id) AS rn FROM act) WHERE rn <= 10
), c AS (SELECT movie_id, title FROM movie_catalog WHERE title IS NOT NULL AND genres IS NOT NULL)
SELECT year, string_agg(title || '|' || CAST(tot AS VARCHAR), '//' ORDER BY tot DESC, title DESC) AS movies
FROM cut JOIN c USING (movie_id) GROUP BY year
