-- The vocabulary of the SQL definitions: what the raw text of the inputs means.

-- History and feed, with `number` (any), `stars` (valid ratings only) and `seconds` (valid times).
read_ratings AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(rating, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(rating) AS DECIMAL(18, 6)) END AS number,
        CASE WHEN number BETWEEN 0.5 AND 5 THEN number::DOUBLE END AS stars,
        CASE WHEN regexp_full_match("timestamp", '[0-9]{1,10}')
            THEN "timestamp"::BIGINT END AS seconds,
        DATE '1970-01-01' + (seconds // 86400)::INT AS day,
        date_trunc('month', day)::DATE AS month
    FROM (
        SELECT 'history' AS origin, * FROM ratings
        UNION ALL BY NAME
        SELECT 'feed' AS origin, * FROM rating_feed
    )
),
history AS (SELECT * FROM read_ratings WHERE origin = 'history'),
feed AS (SELECT * FROM read_ratings WHERE origin = 'feed'),
votes AS (SELECT * FROM history WHERE stars IS NOT NULL),
likes AS (
    SELECT DISTINCT userId, movieId FROM votes
    WHERE stars >= 4 AND userId IS NOT NULL AND movieId IS NOT NULL
),

-- The rating summary of the history, of the history with fractions kept, and of history and feed.
summaries AS (
    SELECT
        kind,
        movieId,
        (sign(sum(millionths)) * ((2 * abs(sum(millionths)) + 10000 * count(millionths))
            // nullif(20000 * count(millionths), 0)))::DOUBLE / 100 AS avg_rating,
        count(userId) AS count_of_ratings
    FROM (
        SELECT
            *,
            CASE WHEN kind = 'exact' THEN (number::DECIMAL(30, 6) * 1000000)::HUGEINT
                ELSE try_cast(trunc(number) AS INT)::HUGEINT * 1000000 END AS millionths
        FROM (
            SELECT *, unnest(if(origin = 'history', ['cut', 'exact', 'with feed'], ['with feed'])) AS kind
            FROM read_ratings
        )
    )
    GROUP BY kind, movieId
),
summary AS (SELECT * EXCLUDE (kind) FROM summaries WHERE kind = 'cut'),

-- Catalog rows with their valid date and their id as a whole number.
catalog_rows AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND release_date >= '0001'
            THEN try_cast(release_date AS DATE) END AS released,
        CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(id) AS BIGINT) END AS id_number
    FROM films
),
film AS (
    SELECT id, min(id_number) AS id_number, min(title) AS title, min(released) AS released
    FROM catalog_rows WHERE id IS NOT NULL GROUP BY id
),
film_amounts AS (
    SELECT
        id,
        max(budget_number) FILTER (budget_number > 0) AS budget,
        max(revenue_number) FILTER (revenue_number > 0) AS revenue
    FROM (
        SELECT
            id,
            CASE WHEN regexp_full_match(budget, ' *[+-]?[0-9]+ *')
                THEN try_cast(trim(budget) AS BIGINT) END AS budget_number,
            CASE WHEN regexp_full_match(revenue, ' *[+-]?[0-9]+ *')
                THEN try_cast(trim(revenue) AS BIGINT) END AS revenue_number
        FROM films WHERE id IS NOT NULL
    )
    GROUP BY id
),

-- Every distinct embedded cell as a list of JSON objects, or null if it is unreadable. Single-quoted
-- strings are requoted first, and a collection's bare None becomes null.
list_cells AS (
    SELECT
        field,
        cell,
        CASE json_type(try_cast(requoted AS JSON))
            WHEN 'ARRAY' THEN json_extract(try_cast(requoted AS JSON), '$[*]')
            WHEN 'OBJECT' THEN [try_cast(requoted AS JSON)]
        END AS elements
    FROM (
        SELECT
            field,
            cell,
            array_to_string(list_transform(
                regexp_extract_all(cell, '"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+|["'']'),
                lambda token: CASE
                    WHEN token LIKE '''%'''
                        THEN '"' || replace(replace(token[2:-2], '"', '\"'), '\''', '''') || '"'
                    WHEN field = 'belongs_to_collection' THEN replace(token, 'None', 'null')
                    ELSE token END
            ), '') AS requoted
        FROM (
            SELECT DISTINCT field, cell FROM films
            UNPIVOT (cell FOR field IN (
                genres, production_companies, production_countries, spoken_languages, belongs_to_collection
            ))
        )
    )
),
cell_elements AS (
    SELECT
        *,
        element ->> 'name' AS name,
        CASE WHEN json_type(element -> 'id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(element ->> 'id' AS BIGINT) END AS element_id
    FROM (
        SELECT field, cell, unnest(elements) AS element, generate_subscripts(elements, 1) AS position
        FROM list_cells
    )
),
genre_elements AS (
    SELECT id, try_cast(element_id AS INT) AS genre_id, name AS genre
    FROM films JOIN cell_elements ON field = 'genres' AND cell = genres
),
genre_columns AS (
    SELECT
        row_number() OVER (ORDER BY bool_and(genre IS NOT NULL), min(genre))::INT AS column_position,
        lower(coalesce(genre, 'null')) || ' {noun}' AS column_name,
        count(*) AS total
    FROM genre_elements GROUP BY column_name
),
film_genres AS (
    SELECT DISTINCT id, genre FROM genre_elements WHERE id IS NOT NULL AND genre IS NOT NULL
),

-- The ids that stand for one film.
film_groups AS (
    WITH RECURSIVE links AS (
        SELECT a.id AS one, b.id AS other
        FROM catalog_rows AS a JOIN catalog_rows AS b USING (imdb_id)
        WHERE regexp_full_match(imdb_id, 'tt[0-9]+')
        UNION
        SELECT a.id, b.id
        FROM catalog_rows AS a JOIN catalog_rows AS b
            ON a.released = b.released AND lower(trim(a.title, ' ')) = lower(trim(b.title, ' '))
        WHERE trim(a.title, ' ') <> ''
    ),
    reached AS (
        SELECT id, id AS member FROM film
        UNION
        SELECT id, other FROM reached JOIN links ON one = member WHERE other IS NOT NULL
    )
    SELECT id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY id
),

-- The five best catalog rows under each kind of summary.
top_five AS (
    SELECT kinds.kind, movieId, id, avg_rating, title, count_of_ratings
    FROM (SELECT *, unnest(['cut', 'exact', 'with feed']) AS kind FROM catalog_rows) AS kinds
    LEFT JOIN summaries ON summaries.kind = kinds.kind AND movieId = id
    QUALIFY row_number() OVER (
        PARTITION BY kinds.kind
        ORDER BY avg_rating DESC NULLS LAST, count_of_ratings DESC NULLS LAST,
            id_number NULLS LAST, id NULLS LAST, title NULLS LAST
    ) <= 5
)
