SELECT
    if(day < released, -1, year(day) - year(released))::INT AS age_years,
    count(*) AS rating_count,
    count(DISTINCT id) AS film_count,
    avg(stars) AS mean_rating
FROM film JOIN votes ON movieId = id
WHERE released IS NOT NULL AND seconds IS NOT NULL
GROUP BY age_years
