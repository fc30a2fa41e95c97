-- Catalog rows breaking each data rule.
WITH k AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM movie_catalog),
c AS (
  SELECT
    count(*) FILTER (WHERE title IS NULL) AS null_title,
    count(*) FILTER (WHERE genres IS NULL) AS null_genres,
    count(*) FILTER (WHERE genres = '(no genres listed)') AS no_genres_listed,
    count(*) FILTER (WHERE regexp_matches(title, '^[\s\v\x1c-\x1f\x85\pZ]|[\s\v\x1c-\x1f\x85\pZ]$')) AS untrimmed_title,
    count(*) FILTER (WHERE title IS NOT NULL AND NOT regexp_matches(
      regexp_replace(title, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g'), '\([0-9]{4}\)$')) AS missing_release_year,
    count(*) FILTER (WHERE list_contains(string_split(genres, '|'), '')) AS empty_genre_token,
    count(*) FILTER (WHERE n > 1) AS duplicate_id
  FROM k
)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'null_title' AS rule, null_title AS rows FROM c UNION ALL
  SELECT 'null_genres', null_genres FROM c UNION ALL
  SELECT 'no_genres_listed', no_genres_listed FROM c UNION ALL
  SELECT 'untrimmed_title', untrimmed_title FROM c UNION ALL
  SELECT 'missing_release_year', missing_release_year FROM c UNION ALL
  SELECT 'empty_genre_token', empty_genre_token FROM c UNION ALL
  SELECT 'duplicate_id', duplicate_id FROM c)
