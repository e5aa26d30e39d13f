WITH scored AS (
    SELECT
        id,
        title,
        count(*) AS rating_count,
        avg(number) AS mean_rating,
        (sum(number) + 25 * (SELECT avg(number) FROM votes)) / (count(*) + 25) AS score
    FROM film JOIN votes ON movieId = id
    GROUP BY id, title
)
SELECT row_number() OVER (ORDER BY score DESC, rating_count DESC, id)::INT AS place, *
FROM scored
QUALIFY place <= 100
