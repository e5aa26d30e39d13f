WITH RECURSIVE links AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY movieId) AS fans,
        count(*) OVER (PARTITION BY userId) AS films,
        count(DISTINCT movieId) OVER () AS n
    FROM likes
),
walk AS (
    SELECT DISTINCT 0 AS step, movieId, fans AS fan_count, 1 / n AS score FROM links
    UNION ALL
    SELECT step + 1, movieId, fans, 0.15::DOUBLE / n + 0.85 * sum(held / films)
    FROM (
        SELECT step, userId, sum(score / fans) AS held
        FROM walk JOIN links USING (movieId) WHERE step < 20 GROUP BY step, userId
    ) JOIN links USING (userId)
    GROUP BY step, movieId, fans, n
)
SELECT movieId, fan_count, score FROM walk WHERE step = 20
