-- Per genre: rated movies, their counted non-NaN ratings and the mean.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), g AS (
  SELECT DISTINCT movie_id, genre FROM (
    SELECT movie_id, unnest(string_split(genres, '|')) AS genre
    FROM movie_catalog
    WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> '(no genres listed)')
)
SELECT genre, count(DISTINCT movie_id) AS movies, count(*) AS ratings, avg(rating) AS avg_rating
FROM r JOIN g USING (movie_id) WHERE NOT isnan(rating) GROUP BY genre
