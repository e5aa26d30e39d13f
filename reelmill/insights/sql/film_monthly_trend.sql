SELECT DISTINCT ON (movieId, month)
    movieId,
    month,
    count(*) OVER this_month AS rating_count,
    avg(stars) OVER this_month AS mean_rating,
    count(*) OVER so_far AS running_count,
    avg(stars) OVER so_far AS running_mean,
    avg(stars) OVER (so_far RANGE INTERVAL 11 MONTHS PRECEDING) AS trailing_mean
FROM votes
WHERE movieId IS NOT NULL AND seconds IS NOT NULL
WINDOW this_month AS (PARTITION BY movieId, month), so_far AS (PARTITION BY movieId ORDER BY month)
