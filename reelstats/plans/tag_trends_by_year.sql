-- Each UTC year's 10 most used normalised tags, ties kept.
WITH nt AS (
  SELECT user_id, movie_id, ts,
         trim(regexp_replace(lower(nfc_normalize(tag)), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS tag
  FROM movie_tags WHERE tag IS NOT NULL
), ntag AS (SELECT * FROM nt WHERE tag <> ''), u AS (
  SELECT CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year, tag, count(*) AS uses
  FROM ntag WHERE ts BETWEEN -62135596800 AND 253402300799 GROUP BY 1, 2)
SELECT year, tag, uses, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY uses DESC) AS INTEGER) AS rank FROM u)
WHERE rank <= 10
