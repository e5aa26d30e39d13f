WITH means AS (
    SELECT
        movieId,
        count(*) AS rating_count,
        sum(trunc(number))::DECIMAL(30, 6) AS cut,
        sum(number)::DECIMAL(30, 6) AS kept
    FROM history WHERE try_cast(trunc(number) AS INT) IS NOT NULL GROUP BY movieId
),
hundredths AS (
    SELECT
        movieId,
        rating_count,
        sign(cut) * ((abs(cut * 1000000)::HUGEINT + 5000 * rating_count) // (10000 * rating_count)) AS cut,
        sign(kept) * ((abs(kept * 1000000)::HUGEINT + 5000 * rating_count) // (10000 * rating_count)) AS kept
    FROM means
)
SELECT movieId, rating_count, cut / 100 AS avg_rating, kept / 100 AS exact_rating, (kept - cut) / 100 AS understated_by
FROM hundredths
