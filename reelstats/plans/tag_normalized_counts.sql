-- Uses, movies and users per normalised tag.
WITH nt AS (
  SELECT user_id, movie_id, ts,
         trim(regexp_replace(lower(nfc_normalize(tag)), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS tag
  FROM movie_tags WHERE tag IS NOT NULL
), ntag AS (SELECT * FROM nt WHERE tag <> '')
SELECT tag, count(*) AS uses, count(DISTINCT movie_id) AS movies, count(DISTINCT user_id) AS users
FROM ntag GROUP BY tag
