-- The catalog and the ratings as given by the delivered files that have all required columns.
films AS (
    SELECT
        cells[list_position(names, 'id')] AS id,
        cells[list_position(names, 'title')] AS title,
        cells[list_position(names, 'release_date')] AS release_date,
        cells[list_position(names, 'genres')] AS genres,
        cells[list_position(names, 'belongs_to_collection')] AS belongs_to_collection,
        cells[list_position(names, 'production_companies')] AS production_companies,
        cells[list_position(names, 'production_countries')] AS production_countries,
        cells[list_position(names, 'spoken_languages')] AS spoken_languages
    FROM delivered_rows
    WHERE source = 'catalog' AND list_has_all(names, ['title', 'id', 'release_date', 'genres'])
),
ratings AS (
    SELECT
        cells[list_position(names, 'userId')] AS userId,
        cells[list_position(names, 'movieId')] AS movieId,
        cells[list_position(names, 'rating')] AS rating,
        cells[list_position(names, 'timestamp')] AS "timestamp"
    FROM delivered_rows
    WHERE source = 'ratings' AND list_has_all(names, ['rating', 'movieId'])
)
