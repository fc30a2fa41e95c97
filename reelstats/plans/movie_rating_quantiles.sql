SELECT movie_id, count(*) AS ratings,
       quantile_disc(rating, 0.25) AS q1_rating,
       quantile_disc(rating, 0.5) AS median_rating,
       quantile_disc(rating, 0.75) AS q3_rating
FROM movie_ratings
WHERE movie_id IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
  AND CAST(rating AS VARCHAR) <> 'nan'
GROUP BY movie_id
