-- Genre tokens of movies whose average within a year is at least 3.5.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), g AS (
  SELECT movie_id, unnest(string_split(genres, '|')) AS genre
  FROM movie_catalog
  WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> '(no genres listed)'
), q AS (
  SELECT movie_id, year FROM r GROUP BY movie_id, year
  HAVING sum(rating) / count(*) >= 3.5 AND NOT isnan(sum(rating) / count(*))
)
SELECT year, genre, count(*) AS num FROM q JOIN g USING (movie_id) GROUP BY year, genre
