WITH fans AS (SELECT movieId, count(*) AS fans FROM likes GROUP BY movieId),
premises AS (
    SELECT userId, movieId AS if_a, NULL AS if_b FROM likes
    UNION ALL
    SELECT userId, a.movieId, b.movieId
    FROM likes AS a JOIN likes AS b USING (userId) WHERE a.movieId < b.movieId
),
common_premises AS (
    SELECT *, count(*) OVER (PARTITION BY if_a, if_b) AS holders FROM premises QUALIFY holders >= 20
)
SELECT
    if_a,
    if_b,
    movieId AS then_id,
    count(*) AS support,
    count(*) / holders AS confidence,
    count(*) / holders * (SELECT count(DISTINCT userId) FROM likes) / fans.fans AS lift
FROM common_premises JOIN likes USING (userId) JOIN fans USING (movieId)
WHERE movieId <> if_a AND movieId IS DISTINCT FROM if_b
GROUP BY if_a, if_b, movieId, holders, fans.fans
HAVING support >= 20 AND confidence >= 0.25
