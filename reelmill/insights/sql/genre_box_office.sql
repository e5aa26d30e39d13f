SELECT
    genre,
    count(*) AS film_count,
    sum(budget)::DECIMAL(38, 0) AS total_budget,
    sum(revenue)::DECIMAL(38, 0) AS total_revenue,
    count(*) FILTER (revenue > budget) AS profitable_count,
    median(revenue / budget) AS median_return
FROM film_genres JOIN film_amounts USING (id)
WHERE budget IS NOT NULL AND revenue IS NOT NULL
GROUP BY genre
