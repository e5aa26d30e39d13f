WITH liked AS (
    SELECT userId, genre, count(DISTINCT id) OVER (PARTITION BY userId) AS all_liked
    FROM likes JOIN film_genres ON id = movieId
)
SELECT
    userId,
    row_number() OVER (PARTITION BY userId ORDER BY count(*) DESC, genre)::INT AS place,
    genre,
    count(*) AS liked_films,
    count(*) / all_liked AS share
FROM liked
GROUP BY userId, genre, all_liked
QUALIFY place <= 3
