-- Users per first-rating year and how many rate again each later year.
WITH r AS (
  SELECT user_id, movie_id, rating, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND ts BETWEEN -62135596800 AND 253402300799
), uy AS (SELECT DISTINCT user_id, year FROM r), c AS (SELECT user_id, min(year) AS cohort FROM uy GROUP BY 1)
SELECT cohort, CAST(year - cohort AS INTEGER) AS years_after, count(*) AS users
FROM uy JOIN c USING (user_id) GROUP BY 1, 2
