-- Release year from the final parentheses of each title.
SELECT movie_id, title,
       CAST(nullif(regexp_extract(regexp_replace(title, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g'),
                                  '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS release_year
FROM movie_catalog WHERE title IS NOT NULL
