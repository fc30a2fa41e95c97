-- Global mean, damped movie biases and damped user biases of current ratings.
-- NaN is recognised by its text, a test DuckDB evaluates the same over Parquet views.
WITH latest AS MATERIALIZED (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM movie_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
      AND ts BETWEEN -62135596800 AND 253402300799)
  WHERE rn = 1
), valued AS (
  SELECT user_id, movie_id, CASE WHEN CAST(rating AS VARCHAR) = 'nan' THEN NULL ELSE rating END AS rating FROM latest
), cur AS (SELECT * FROM valued WHERE rating IS NOT NULL), mu AS (SELECT avg(rating) AS mu FROM cur),
bm AS (SELECT movie_id, sum(rating - mu) / (25 + count(*)) AS b FROM cur, mu GROUP BY movie_id),
bu AS (
  SELECT user_id, sum(rating - mu - bm.b) / (10 + count(*)) AS b
  FROM cur JOIN bm USING (movie_id), mu GROUP BY user_id)
SELECT 'global' AS kind, CAST(0 AS BIGINT) AS id, mu AS value FROM mu
UNION ALL SELECT 'movie', movie_id, b FROM bm
UNION ALL SELECT 'user', user_id, b FROM bu
