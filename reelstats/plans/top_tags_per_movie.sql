-- Each movie's 3 most used normalised tags, ties kept.
WITH nt AS (
  SELECT user_id, movie_id, ts,
         trim(regexp_replace(lower(nfc_normalize(tag)), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS tag
  FROM movie_tags WHERE tag IS NOT NULL
), ntag AS (SELECT * FROM nt WHERE tag <> ''), u AS (SELECT movie_id, tag, count(*) AS uses FROM ntag WHERE movie_id IS NOT NULL GROUP BY 1, 2)
SELECT movie_id, tag, uses, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY movie_id ORDER BY uses DESC) AS INTEGER) AS rank FROM u)
WHERE rank <= 3
