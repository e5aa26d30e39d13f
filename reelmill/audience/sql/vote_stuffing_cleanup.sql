WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY userId) AS size
    FROM (SELECT DISTINCT userId, movieId FROM history WHERE userId IS NOT NULL AND movieId IS NOT NULL)
    QUALIFY size >= 20
),
copying AS (
    SELECT a.userId FROM rated AS a JOIN rated AS b ON a.movieId = b.movieId AND a.userId <> b.userId
    GROUP BY a.userId, b.userId, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
bursts AS (
    SELECT movieId, day, true AS is_burst FROM votes WHERE movieId IS NOT NULL AND seconds IS NOT NULL
    GROUP BY movieId, day
    QUALIFY count(*) >= 20 AND count(*) * 28 >= 5 * coalesce(sum(count(*)) OVER (
        PARTITION BY movieId ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0)
),
flooding AS (
    SELECT userId FROM history LEFT JOIN bursts USING (movieId, day) WHERE userId IS NOT NULL
    GROUP BY userId HAVING bool_and(is_burst IS NOT NULL AND stars IS NOT NULL)
),
judged AS (
    SELECT
        movieId,
        userId,
        try_cast(trunc(number) AS INT) AS whole,
        coalesce(userId IN (FROM copying UNION FROM flooding), false) AS is_removed
    FROM history
),
remaining AS (
    SELECT
        movieId,
        count(*) FILTER (is_removed) AS removed_count,
        sum(whole) FILTER (NOT is_removed) AS total,
        count(whole) FILTER (NOT is_removed) AS scored,
        count(userId) FILTER (NOT is_removed) AS count_of_ratings
    FROM judged GROUP BY movieId
)
SELECT
    remaining.movieId,
    removed_count,
    summary.avg_rating AS avg_before,
    (sign(total) * ((200 * abs(total) + scored) // (2 * scored)))::DOUBLE / 100 AS avg_rating,
    remaining.count_of_ratings
FROM remaining JOIN summary ON summary.movieId IS NOT DISTINCT FROM remaining.movieId
