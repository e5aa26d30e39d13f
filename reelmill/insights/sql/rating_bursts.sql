WITH busy AS (
    SELECT movieId, day, count(*) AS rating_count, avg(stars) AS mean_rating
    FROM votes WHERE movieId IS NOT NULL AND seconds IS NOT NULL
    GROUP BY movieId, day HAVING count(*) >= 20
)
SELECT busy.*, count(stars) AS prior_count, avg(stars) AS prior_mean
FROM busy LEFT JOIN votes ON votes.movieId = busy.movieId AND busy.day - votes.day BETWEEN 1 AND 28
GROUP BY busy.movieId, busy.day, rating_count, mean_rating
HAVING rating_count * 28 >= prior_count * 5
