WITH listings AS (
    SELECT id, 'country' AS facet, element ->> 'iso_3166_1' AS code, name
    FROM films JOIN cell_elements ON field = 'production_countries' AND cell = production_countries
    UNION ALL
    SELECT id, 'language', element ->> 'iso_639_1', name
    FROM films JOIN cell_elements ON field = 'spoken_languages' AND cell = spoken_languages
)
SELECT
    facet,
    code,
    min(name) AS name,
    count(DISTINCT id) AS film_count,
    count(DISTINCT id) FILTER (codes = 1) AS sole_count
FROM (SELECT *, count(DISTINCT code) OVER (PARTITION BY id, facet) AS codes FROM listings)
WHERE id IS NOT NULL AND code IS NOT NULL
GROUP BY facet, code
