WITH elements AS (
    SELECT id, 'genre' AS kind, try_cast(element_id AS INT)::VARCHAR AS code, name
    FROM films JOIN cell_elements ON field = 'genres' AND cell = genres
    UNION ALL
    SELECT id, 'company', element_id::VARCHAR, name
    FROM films JOIN cell_elements ON field = 'production_companies' AND cell = production_companies
    UNION ALL
    SELECT id, 'country', element ->> 'iso_3166_1', name
    FROM films JOIN cell_elements ON field = 'production_countries' AND cell = production_countries
    UNION ALL
    SELECT id, 'language', element ->> 'iso_639_1', name
    FROM films JOIN cell_elements ON field = 'spoken_languages' AND cell = spoken_languages
),
mentions AS (SELECT DISTINCT * FROM elements WHERE id IS NOT NULL AND code IS NOT NULL),
members AS (
    SELECT kind, code, name FROM mentions GROUP BY kind, code, name
    QUALIFY row_number() OVER (PARTITION BY kind, code ORDER BY name IS NULL, count(*) DESC, name) = 1
)
SELECT id, title, kind, code, name
FROM film LEFT JOIN (SELECT DISTINCT id, kind, code FROM mentions) USING (id) LEFT JOIN members USING (kind, code)
