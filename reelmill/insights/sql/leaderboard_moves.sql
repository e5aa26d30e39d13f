WITH ranked AS (
    SELECT
        kind, id, avg_rating,
        rank() OVER (PARTITION BY kind ORDER BY avg_rating DESC, count_of_ratings DESC) AS rank
    FROM film JOIN summaries ON movieId = id
    WHERE avg_rating IS NOT NULL
)
SELECT
    later.id,
    earlier.avg_rating AS avg_before,
    later.avg_rating AS avg_after,
    earlier.rank AS rank_before,
    later.rank AS rank_after,
    earlier.rank - later.rank AS places_gained
FROM ranked AS later LEFT JOIN ranked AS earlier ON earlier.kind = 'cut' AND earlier.id = later.id
WHERE later.kind = 'with feed'
