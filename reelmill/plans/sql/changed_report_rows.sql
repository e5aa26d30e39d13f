SELECT
    list_position(
        ['count_of_distinct_films', 'avg_ratings', 'top_five_rated', 'films_per_year', 'count_of_films_per_genre'],
        report
    )::INT AS report_no,
    if(report = 'count_of_films_per_genre', left(item, -length(' films')), item) AS item,
    title,
    avg_rating,
    total,
    sum(delta)::BIGINT AS delta
FROM (SELECT *, -1 AS delta FROM ({before}) UNION ALL SELECT *, 1 FROM ({after})) AS editions
GROUP BY report, editions.item, title, avg_rating, total
HAVING sum(editions.delta) <> 0
