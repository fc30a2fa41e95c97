WITH counted AS (
    SELECT user_id, movie_id, rating, ts
    FROM movie_ratings
    WHERE movie_id IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
      AND CAST(rating AS VARCHAR) NOT IN ('nan', 'inf', '-inf')
)
SELECT user_id, movie_id, rating, ts,
       count(*) OVER movie AS movie_ratings_before, avg(rating) OVER movie AS movie_avg_before,
       count(*) OVER person AS user_ratings_before, avg(rating) OVER person AS user_avg_before
FROM counted
WINDOW movie AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       person AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
