WITH RECURSIVE used AS (
    SELECT userId, movieId, stars, avg(stars) OVER () AS overall
    FROM votes WHERE userId IS NOT NULL AND movieId IS NOT NULL
),
-- Odd steps hold the films' offsets and even steps the users'.
offsets AS (
    SELECT 1 AS step, movieId AS id, sum(stars - overall) / (count(*) + 10) AS shift
    FROM used GROUP BY movieId
    UNION ALL
    SELECT step + 1, other, sum(stars - overall - shift) / (count(*) + 10)
    FROM offsets JOIN (
        SELECT 1 AS parity, movieId AS id, userId AS other, stars, overall FROM used
        UNION ALL
        SELECT 0, userId, movieId, stars, overall FROM used
    ) USING (id)
    WHERE step < 19 AND step % 2 = parity
    GROUP BY step, other
)
SELECT
    movieId,
    count(*) AS rating_count,
    avg(stars) AS mean_rating,
    any_value(overall + shift) AS adjusted_rating
FROM used JOIN offsets ON step = 19 AND id = movieId
GROUP BY movieId
