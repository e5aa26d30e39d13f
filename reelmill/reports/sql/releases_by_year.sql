SELECT year(released)::INT AS release_year, count(id) AS {noun}_released
FROM catalog_rows GROUP BY release_year
