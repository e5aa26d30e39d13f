WITH sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS size FROM film_genres)
SELECT
    a.genre AS genre_a,
    b.genre AS genre_b,
    count(*) AS film_count,
    a.size AS films_a,
    b.size AS films_b,
    count(*) * (SELECT count(DISTINCT id) FROM film_genres) / (a.size * b.size) AS lift
FROM sized AS a JOIN sized AS b ON a.id = b.id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.size, b.size
