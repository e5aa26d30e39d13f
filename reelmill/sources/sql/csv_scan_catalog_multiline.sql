SELECT
    file_id,
    cells[list_position(names, 'adult')] AS adult,
    cells[list_position(names, 'belongs_to_collection')] AS belongs_to_collection,
    cells[list_position(names, 'budget')] AS budget,
    cells[list_position(names, 'genres')] AS genres,
    cells[list_position(names, 'homepage')] AS homepage,
    cells[list_position(names, 'id')] AS id,
    cells[list_position(names, 'imdb_id')] AS imdb_id,
    cells[list_position(names, 'original_language')] AS original_language,
    cells[list_position(names, 'original_title')] AS original_title,
    cells[list_position(names, 'overview')] AS overview,
    cells[list_position(names, 'popularity')] AS popularity,
    cells[list_position(names, 'poster_path')] AS poster_path,
    cells[list_position(names, 'production_companies')] AS production_companies,
    cells[list_position(names, 'production_countries')] AS production_countries,
    cells[list_position(names, 'release_date')] AS release_date,
    cells[list_position(names, 'revenue')] AS revenue,
    cells[list_position(names, 'runtime')] AS runtime,
    cells[list_position(names, 'spoken_languages')] AS spoken_languages,
    cells[list_position(names, 'status')] AS status,
    cells[list_position(names, 'tagline')] AS tagline,
    cells[list_position(names, 'title')] AS title,
    cells[list_position(names, 'video')] AS video,
    cells[list_position(names, 'vote_average')] AS vote_average,
    cells[list_position(names, 'vote_count')] AS vote_count
FROM delivered_rows WHERE source = 'catalog'
