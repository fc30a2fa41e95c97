-- Movies listing each pair of distinct genre tokens on one catalog row.
WITH rowg AS (
  SELECT row_number() OVER () AS rid, movie_id, unnest(string_split(genres, '|')) AS genre
  FROM movie_catalog
  WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> '(no genres listed)'
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT a.movie_id) AS movies
FROM rowg a JOIN rowg b ON a.rid = b.rid AND a.genre < b.genre
GROUP BY 1, 2
