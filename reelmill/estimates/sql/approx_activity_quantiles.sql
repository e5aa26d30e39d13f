WITH counts AS (
    SELECT 'film' AS side, count(*) AS n FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
    UNION ALL
    SELECT 'user', count(*) FROM ratings WHERE userId IS NOT NULL GROUP BY userId
)
SELECT
    side,
    percentile,
    len(sorted) AS population,
    sorted[(percentile * len(sorted) + 99) // 100] AS rating_count
FROM (
    SELECT side, list(n ORDER BY n) AS sorted, unnest([10, 25, 50, 75, 90, 99]) AS percentile
    FROM counts GROUP BY side
)
