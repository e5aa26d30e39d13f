WITH names AS (
    SELECT cell, list(name ORDER BY position) AS genre_names
    FROM cell_elements WHERE field = 'genres' AND name IS NOT NULL GROUP BY cell
)
SELECT
    id AS raw_id,
    id_number AS film_id,
    id_number IS NOT NULL AS accepted,
    nullif(trim(title, ' '), '') AS title,
    released AS release_date,
    coalesce(genre_names, []) AS genre_names,
    CASE WHEN regexp_full_match(budget, ' *\+?0*[1-9][0-9]* *')
        THEN try_cast(trim(budget) AS BIGINT) END AS budget,
    CASE WHEN regexp_full_match(revenue, ' *\+?0*[1-9][0-9]* *')
        THEN try_cast(trim(revenue) AS BIGINT) END AS revenue,
    CASE WHEN regexp_full_match(runtime, ' *\+?[0-9]+(\.[0-9]+)? *')
        THEN nullif(trim(runtime)::DOUBLE, 0) END AS runtime
FROM (SELECT DISTINCT * FROM catalog_rows) LEFT JOIN names ON cell = genres
