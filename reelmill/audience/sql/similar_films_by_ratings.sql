WITH sized AS (SELECT *, count(*) OVER (PARTITION BY movieId) AS fans FROM likes),
pairs AS (
    SELECT
        a.movieId,
        b.movieId AS similar_id,
        count(*) AS shared_fans,
        count(*) / (a.fans + b.fans - count(*)) AS similarity
    FROM sized AS a JOIN sized AS b ON a.userId = b.userId AND a.movieId <> b.movieId
    GROUP BY a.movieId, b.movieId, a.fans, b.fans
    HAVING count(*) >= 3
)
SELECT
    movieId,
    row_number() OVER (
        PARTITION BY movieId ORDER BY similarity DESC, shared_fans DESC, similar_id
    )::INT AS place,
    similar_id, shared_fans, similarity
FROM pairs
QUALIFY place <= 10
