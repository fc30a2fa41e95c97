-- Titles, genres, rating figures and most used tags of each catalog movie.
WITH titles AS (
  SELECT movie_id, coalesce(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)), []) AS titles
  FROM movie_catalog GROUP BY movie_id
), tokens AS (
  SELECT movie_id, unnest(string_split(genres, '|')) AS genre
  FROM movie_catalog
  WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> '(no genres listed)'
), genres AS (
  SELECT movie_id, list_sort(list(DISTINCT genre)) AS genres FROM tokens GROUP BY movie_id
), rated AS (
  SELECT movie_id, count(*) AS ratings, sum(rating) / count(*) AS avg_rating
  FROM movie_ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND ts BETWEEN -62135596800 AND 253402300799
  GROUP BY movie_id
), nt AS (
  SELECT movie_id, trim(regexp_replace(lower(nfc_normalize(tag)), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS tag
  FROM movie_tags WHERE tag IS NOT NULL
), ranked AS (
  SELECT movie_id, tag, count(*) AS uses, rank() OVER (PARTITION BY movie_id ORDER BY count(*) DESC) AS pos
  FROM nt WHERE tag <> '' GROUP BY movie_id, tag
), tags AS (
  SELECT movie_id, list({'uses': uses, 'tag': tag} ORDER BY uses DESC, tag) AS tags
  FROM ranked WHERE pos <= 3 GROUP BY movie_id
)
SELECT movie_id, titles, coalesce(genres, []) AS genres, coalesce(ratings, 0) AS ratings, avg_rating,
       coalesce(tags, []) AS tags
FROM titles LEFT JOIN genres USING (movie_id) LEFT JOIN rated USING (movie_id) LEFT JOIN tags USING (movie_id)
