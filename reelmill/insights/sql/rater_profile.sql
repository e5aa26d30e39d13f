SELECT
    userId,
    count(*) AS rating_count,
    count(DISTINCT movieId) AS film_count,
    avg(stars) AS mean_rating,
    avg(film_mean) AS crowd_mean,
    make_timestamp(min(seconds) * 1000000) AS first_rated_at,
    make_timestamp(max(seconds) * 1000000) AS last_rated_at,
    count(DISTINCT day) AS active_days
FROM (
    SELECT *, avg(stars) OVER (PARTITION BY movieId) AS film_mean
    FROM votes WHERE userId IS NOT NULL AND movieId IS NOT NULL
)
GROUP BY userId
