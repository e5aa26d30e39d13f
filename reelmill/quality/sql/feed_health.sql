SELECT
    make_timestamp(epoch_us(received_at))::DATE AS day,
    count(*) AS delivery_count,
    count(*) FILTER (NOT is_sound) AS faulty_count,
    count(*) FILTER (is_sound AND delay > 3600) AS late_count,
    count(*) FILTER (is_sound AND delay < 0) AS early_count,
    max(delay) FILTER (is_sound) AS longest_delay,
    count(*) FILTER (is_sound AND copy > 1) AS sent_again_count
FROM (
    SELECT
        received_at,
        coalesce(trim(userId, ' ') <> '' AND trim(movieId, ' ') <> '', false)
            AND stars IS NOT NULL AND seconds IS NOT NULL AS is_sound,
        epoch_us(received_at) // 1000000 - seconds AS delay,
        row_number() OVER (PARTITION BY userId, movieId, rating, "timestamp" ORDER BY received_at) AS copy
    FROM feed
)
GROUP BY day
