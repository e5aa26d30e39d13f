WITH credits AS (
    SELECT id, element_id AS company_id, min(name) AS name
    FROM films JOIN cell_elements ON field = 'production_companies' AND cell = production_companies
    WHERE id IS NOT NULL AND element_id IS NOT NULL
    GROUP BY id, element_id
),
reception AS (
    SELECT company_id, count(stars) AS rating_count, avg(stars) AS mean_rating
    FROM credits LEFT JOIN votes ON movieId = id GROUP BY company_id
)
SELECT
    company_id,
    min(name) AS company_name,
    count(*) AS film_count,
    coalesce(sum(revenue), 0)::DECIMAL(38, 0) AS total_revenue,
    rating_count,
    mean_rating
FROM credits JOIN film_amounts USING (id) JOIN reception USING (company_id)
GROUP BY company_id, rating_count, mean_rating
