SELECT
    outcome,
    month,
    count(*) AS row_count,
    sum(stars) FILTER (outcome IN ('loaded', 'repeat')) AS rating_sum
FROM (
    SELECT
        *,
        CASE
            WHEN coalesce(trim(userId, ' '), '') = '' THEN 'no_user'
            WHEN coalesce(trim(movieId, ' '), '') = '' THEN 'no_film'
            WHEN stars IS NULL THEN 'bad_rating'
            WHEN seconds IS NULL THEN 'bad_time'
            WHEN row_number() OVER (PARTITION BY userId, movieId, rating, "timestamp") = 1 THEN 'loaded'
            ELSE 'repeat'
        END AS outcome
    FROM history
)
GROUP BY outcome, month
