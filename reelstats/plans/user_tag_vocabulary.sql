-- Uses, distinct tags and share of the three most used tags per user.
WITH nt AS (
  SELECT user_id, trim(regexp_replace(lower(nfc_normalize(tag)), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS tag
  FROM movie_tags WHERE tag IS NOT NULL
), c AS (
  SELECT user_id, count(*) AS n, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC) AS pos
  FROM nt WHERE tag <> '' GROUP BY user_id, tag
)
SELECT user_id, CAST(sum(n) AS BIGINT) AS uses, count(*) AS tags,
       CAST(sum(n) FILTER (WHERE pos <= 3) AS DOUBLE) / sum(n) AS top3_share
FROM c GROUP BY user_id
