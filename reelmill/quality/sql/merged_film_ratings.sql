SELECT
    group_id,
    group_size,
    count(*) AS rating_count,
    count(DISTINCT userId) AS rater_count,
    avg(stars) FILTER (age = 1) AS mean_rating
FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, userId ORDER BY seconds DESC, stars DESC) AS age
    FROM votes JOIN film_groups ON id = movieId
    WHERE userId IS NOT NULL AND seconds IS NOT NULL
)
GROUP BY group_id, group_size
