SELECT
    year(released)::INT AS release_year,
    row_number() OVER (
        PARTITION BY year(released)
        ORDER BY avg_rating DESC, count_of_ratings DESC, id_number NULLS LAST, id
    )::INT AS place,
    id, title, avg_rating, count_of_ratings
FROM film JOIN summary ON movieId = id
WHERE avg_rating IS NOT NULL AND released IS NOT NULL
QUALIFY place <= 5
