SELECT
    movieId,
    count(*) AS rating_count,
    count(*) FILTER (floor(stars) = 0) AS stars_0,
    count(*) FILTER (floor(stars) = 1) AS stars_1,
    count(*) FILTER (floor(stars) = 2) AS stars_2,
    count(*) FILTER (floor(stars) = 3) AS stars_3,
    count(*) FILTER (floor(stars) = 4) AS stars_4,
    count(*) FILTER (floor(stars) = 5) AS stars_5,
    median(stars) AS median_rating,
    stddev_pop(stars) AS spread
FROM votes WHERE movieId IS NOT NULL GROUP BY movieId
