-- Tag uses per genre and their lift over independence.
WITH nt AS (
  SELECT user_id, movie_id, ts,
         trim(regexp_replace(lower(nfc_normalize(tag)), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS tag
  FROM movie_tags WHERE tag IS NOT NULL
), ntag AS (SELECT * FROM nt WHERE tag <> ''), g AS (
  SELECT DISTINCT movie_id, genre FROM (
    SELECT movie_id, unnest(string_split(genres, '|')) AS genre
    FROM movie_catalog
    WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> '(no genres listed)')
), p AS (
  SELECT tag, genre, count(*) AS uses FROM ntag JOIN g USING (movie_id) GROUP BY 1, 2)
SELECT tag, genre, uses,
       uses * (SELECT sum(uses) FROM p) / (sum(uses) OVER (PARTITION BY tag) * sum(uses) OVER (PARTITION BY genre)) AS lift
FROM p
