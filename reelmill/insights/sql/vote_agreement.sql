WITH outside_scores AS (
    SELECT id, max(try_cast(vote_average AS DOUBLE)) AS outside
    FROM films
    WHERE regexp_full_match(vote_average, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        AND try_cast(vote_average AS DOUBLE) > 0 AND try_cast(vote_average AS DOUBLE) <= 10
    GROUP BY id
),
user_scores AS (
    SELECT movieId AS id, (sum(number) * 1000000)::DOUBLE / (count(*) * 1000000) AS users
    FROM votes GROUP BY movieId
)
SELECT
    (year(released) // 10 * 10)::INT AS decade,
    count(*) AS film_count,
    avg(outside) AS mean_outside_score,
    avg(users) AS mean_user_score,
    CASE WHEN count(*) >= 3 AND count(DISTINCT outside) > 1 AND count(DISTINCT users) > 1
        THEN corr(outside, users) END AS correlation
FROM film JOIN outside_scores USING (id) JOIN user_scores USING (id)
GROUP BY decade
