-- Rating rows breaking each data rule.
WITH c AS (
  SELECT
    count(*) FILTER (WHERE movie_id IS NULL) AS null_movie_id,
    count(*) FILTER (WHERE rating IS NULL) AS null_rating,
    count(*) FILTER (WHERE ts IS NULL) AS null_ts,
    count(*) FILTER (WHERE isnan(rating)) AS nan_rating,
    count(*) FILTER (WHERE NOT isnan(rating) AND (rating < 0.5 OR rating > 5)) AS rating_out_of_range,
    count(*) FILTER (WHERE NOT isnan(rating) AND rating BETWEEN 0.5 AND 5 AND floor(rating * 2) <> rating * 2) AS rating_off_grid,
    count(*) FILTER (WHERE ts NOT BETWEEN -62135596800 AND 253402300799) AS ts_out_of_range,
    count(*) FILTER (WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movie_catalog)) AS orphan_movie
  FROM movie_ratings
), rep AS (
  SELECT coalesce(sum(n - 1), 0) AS repeated_row FROM (
    SELECT count(*) AS n FROM movie_ratings GROUP BY user_id, movie_id, rating, ts)
)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'null_movie_id' AS rule, null_movie_id AS rows FROM c UNION ALL
  SELECT 'null_rating', null_rating FROM c UNION ALL
  SELECT 'null_ts', null_ts FROM c UNION ALL
  SELECT 'nan_rating', nan_rating FROM c UNION ALL
  SELECT 'rating_out_of_range', rating_out_of_range FROM c UNION ALL
  SELECT 'rating_off_grid', rating_off_grid FROM c UNION ALL
  SELECT 'ts_out_of_range', ts_out_of_range FROM c UNION ALL
  SELECT 'orphan_movie', orphan_movie FROM c UNION ALL
  SELECT 'repeated_row', repeated_row FROM rep)
