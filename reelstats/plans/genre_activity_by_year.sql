-- Ratings plus tags on each genre's movies per UTC year.
WITH r AS (
  SELECT movie_id, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
), t AS (
  SELECT movie_id, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year FROM movie_tags
  WHERE movie_id IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
), act AS (
  SELECT movie_id, year, count(*) FILTER (WHERE k = 'r') AS ratings, count(*) FILTER (WHERE k = 't') AS tags,
         count(*) AS tot
  FROM (SELECT movie_id, year, 'r' AS k FROM r UNION ALL SELECT movie_id, year, 't' FROM t) GROUP BY 1, 2
), g AS (
  SELECT DISTINCT movie_id, genre FROM (
    SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movie_catalog
    WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> '(no genres listed)')
)
SELECT year, genre, count(*) AS movies, sum(ratings) AS ratings, sum(tags) AS tags, sum(tot) AS tot
FROM act JOIN g USING (movie_id) GROUP BY year, genre
