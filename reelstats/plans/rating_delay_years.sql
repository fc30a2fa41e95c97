-- Years between a movie's release and each of its ratings.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), ry AS (
  SELECT DISTINCT movie_id,
         CAST(nullif(regexp_extract(regexp_replace(title, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g'),
                             '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS release_year
  FROM movie_catalog WHERE title IS NOT NULL
)
SELECT CAST(year - release_year AS INTEGER) AS delay, count(*) AS ratings
FROM r JOIN ry USING (movie_id) WHERE release_year IS NOT NULL GROUP BY 1
