WITH names AS (
    SELECT cell, count(name) AS named, count(DISTINCT name) AS different
    FROM cell_elements WHERE field = 'genres' GROUP BY cell
)
SELECT
    CASE
        WHEN coalesce(trim(genres, ' '), '') = '' THEN 'missing'
        WHEN elements IS NULL THEN 'unreadable'
        WHEN len(elements) = 0 THEN 'empty'
        WHEN named < len(elements) THEN 'nameless'
        WHEN different < named THEN 'repeated'
        ELSE 'ok'
    END AS state,
    count(*) AS row_count,
    coalesce(sum(len(elements)), 0)::BIGINT AS element_count
FROM films
LEFT JOIN list_cells ON field = 'genres' AND list_cells.cell = genres
LEFT JOIN names ON names.cell = genres
GROUP BY state
