-- Catalog rows with a title and listed genres.
WITH l AS (
  SELECT movie_id, title, genres FROM movie_catalog
  WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> '(no genres listed)'
)
SELECT movie_id, title, genres FROM l
