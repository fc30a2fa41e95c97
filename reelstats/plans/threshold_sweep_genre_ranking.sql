-- The genre ranking at each half-star threshold.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), g AS (
  SELECT movie_id, unnest(string_split(genres, '|')) AS genre
  FROM movie_catalog
  WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> '(no genres listed)'
), a AS (
  SELECT movie_id, sum(rating) / count(*) AS avg_rating FROM r GROUP BY movie_id
), th AS (SELECT i / 2.0 AS threshold FROM range(1, 11) tbl(i))
SELECT CAST(th.threshold AS DOUBLE) AS threshold, genre, count(*) AS num
FROM a JOIN th ON a.avg_rating >= th.threshold AND NOT isnan(a.avg_rating)
JOIN g USING (movie_id)
GROUP BY th.threshold, genre
