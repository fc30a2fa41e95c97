-- One row per genre token of every listed catalog row.
WITH g AS (
  SELECT movie_id, unnest(string_split(genres, '|')) AS genre
  FROM movie_catalog
  WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> '(no genres listed)'
)
SELECT movie_id, genre FROM g
