-- Qualifying-movie genre tokens per genre.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), l AS (
  SELECT movie_id, title, genres FROM movie_catalog
  WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> '(no genres listed)'
), q AS (
  SELECT movie_id, sum(rating) / count(*) AS avg_rating FROM r GROUP BY movie_id
  HAVING sum(rating) / count(*) >= 3.5 AND NOT isnan(sum(rating) / count(*))
)
SELECT genre, count(*) AS num FROM (
  SELECT unnest(string_split(genres, '|')) AS genre FROM l WHERE movie_id IN (SELECT movie_id FROM q))
GROUP BY genre
