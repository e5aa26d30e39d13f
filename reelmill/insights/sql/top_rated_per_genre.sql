SELECT
    genre,
    row_number() OVER (
        PARTITION BY genre ORDER BY avg_rating DESC, count_of_ratings DESC, id_number NULLS LAST, id
    )::INT AS place,
    id, title, avg_rating, count_of_ratings
FROM film_genres JOIN film USING (id) JOIN summary ON movieId = id
WHERE avg_rating IS NOT NULL
QUALIFY place <= 5
