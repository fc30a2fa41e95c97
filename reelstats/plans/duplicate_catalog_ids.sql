-- Catalog ids on two or more rows with their number of distinct versions.
SELECT movie_id, count(*) AS rows, count(DISTINCT (title, genres)) AS versions
FROM movie_catalog GROUP BY movie_id HAVING count(*) >= 2
