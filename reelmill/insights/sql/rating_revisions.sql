SELECT
    floor(in_time[1])::INT AS first_stars,
    floor(in_time[-1])::INT AS last_stars,
    count(*) AS revision_count,
    avg(seconds_between / 86400) AS mean_days_between
FROM (
    SELECT list(stars ORDER BY seconds, stars) AS in_time, max(seconds) - min(seconds) AS seconds_between
    FROM votes WHERE userId IS NOT NULL AND movieId IS NOT NULL AND seconds IS NOT NULL
    GROUP BY userId, movieId
)
WHERE seconds_between > 0
GROUP BY first_stars, last_stars
