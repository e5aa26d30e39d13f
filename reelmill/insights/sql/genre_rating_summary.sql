WITH film_means AS (
    SELECT genre, avg(mean) AS mean_of_films
    FROM film_genres
    JOIN (SELECT movieId AS id, avg(stars) AS mean FROM votes GROUP BY movieId) USING (id)
    GROUP BY genre
)
SELECT
    genre,
    count(DISTINCT id) AS film_count,
    count(DISTINCT movieId) AS rated_film_count,
    count(stars) AS rating_count,
    count(DISTINCT userId) AS rater_count,
    avg(stars) AS mean_rating,
    any_value(mean_of_films) AS mean_of_films
FROM film_genres LEFT JOIN votes ON movieId = id LEFT JOIN film_means USING (genre)
GROUP BY genre
