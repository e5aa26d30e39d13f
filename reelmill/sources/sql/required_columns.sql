WITH headers AS (
    SELECT
        source,
        file_id,
        coalesce(list_transform(
            string_split(arg_min(line, line_no) FILTER (trim(line, ' ') <> ''), ','),
            lambda name: if(name LIKE '"%"', name[2:-2], name)
        ), []) AS names
    FROM (
        SELECT 'catalog' AS source, * FROM film_file_lines
        UNION ALL BY NAME
        SELECT 'ratings' AS source, * FROM rating_file_lines
    )
    GROUP BY source, file_id
)
SELECT
    source,
    file_id,
    coalesce(array_to_string(list_filter(
        if(source = 'catalog', ['genres', 'id', 'release_date', 'title'], ['movieId', 'rating']),
        lambda name: NOT list_contains(names, name)
    ), ','), '') AS missing,
    missing = '' AS accepted,
    CASE WHEN source = 'ratings' THEN list_contains(names, 'userId') END AS has_user_id
FROM headers
