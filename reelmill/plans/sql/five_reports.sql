SELECT
    'count_of_distinct_{noun}' AS report, NULL::VARCHAR AS item, NULL::VARCHAR AS title,
    NULL::DOUBLE AS avg_rating, count(*) AS total
FROM (SELECT DISTINCT title, id FROM films)
UNION ALL
SELECT 'avg_ratings', movieId, NULL, avg_rating, count_of_ratings FROM summary
UNION ALL
SELECT 'top_five_rated', id, title, avg_rating, count_of_ratings FROM top_five WHERE kind = 'cut'
UNION ALL
SELECT '{noun}_per_year', release_date, NULL, NULL, count(id) FROM films GROUP BY release_date
UNION ALL
SELECT 'count_of_{noun}_per_genre', column_name, NULL, NULL, total FROM genre_columns
