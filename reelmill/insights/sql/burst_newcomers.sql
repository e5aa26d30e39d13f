WITH dated AS (
    SELECT *, userId IS NOT NULL AND day = min(day) OVER (PARTITION BY userId) AS is_new
    FROM history WHERE seconds IS NOT NULL
)
SELECT
    movieId,
    day,
    count(*) AS rating_count,
    avg(is_new::INT) AS newcomer_share,
    avg(stars) FILTER (is_new) AS newcomer_mean,
    avg(stars) FILTER (NOT is_new) AS others_mean
FROM dated WHERE movieId IS NOT NULL AND stars IS NOT NULL
GROUP BY movieId, day
QUALIFY rating_count >= 20 AND rating_count * 28 >= 5 * coalesce(sum(count(*)) OVER (
    PARTITION BY movieId ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
), 0)
