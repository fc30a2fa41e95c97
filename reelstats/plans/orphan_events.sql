-- Movie ids used by ratings or tags that no catalog row lists.
WITH r AS (SELECT movie_id, count(*) AS ratings FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY 1),
t AS (SELECT movie_id, count(*) AS tags FROM movie_tags WHERE movie_id IS NOT NULL GROUP BY 1)
SELECT movie_id, coalesce(ratings, 0) AS ratings, coalesce(tags, 0) AS tags
FROM r FULL JOIN t USING (movie_id)
WHERE movie_id NOT IN (SELECT movie_id FROM movie_catalog)
