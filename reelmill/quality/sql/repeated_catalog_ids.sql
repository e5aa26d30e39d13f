SELECT
    id,
    count(*) AS row_count,
    count(DISTINCT films) AS version_count,
    concat_ws(
        ',',
        if(count(DISTINCT [adult]) > 1, 'adult', NULL),
        if(count(DISTINCT [belongs_to_collection]) > 1, 'belongs_to_collection', NULL),
        if(count(DISTINCT [budget]) > 1, 'budget', NULL),
        if(count(DISTINCT [genres]) > 1, 'genres', NULL),
        if(count(DISTINCT [homepage]) > 1, 'homepage', NULL),
        if(count(DISTINCT [imdb_id]) > 1, 'imdb_id', NULL),
        if(count(DISTINCT [original_language]) > 1, 'original_language', NULL),
        if(count(DISTINCT [original_title]) > 1, 'original_title', NULL),
        if(count(DISTINCT [overview]) > 1, 'overview', NULL),
        if(count(DISTINCT [popularity]) > 1, 'popularity', NULL),
        if(count(DISTINCT [poster_path]) > 1, 'poster_path', NULL),
        if(count(DISTINCT [production_companies]) > 1, 'production_companies', NULL),
        if(count(DISTINCT [production_countries]) > 1, 'production_countries', NULL),
        if(count(DISTINCT [release_date]) > 1, 'release_date', NULL),
        if(count(DISTINCT [revenue]) > 1, 'revenue', NULL),
        if(count(DISTINCT [runtime]) > 1, 'runtime', NULL),
        if(count(DISTINCT [spoken_languages]) > 1, 'spoken_languages', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL),
        if(count(DISTINCT [tagline]) > 1, 'tagline', NULL),
        if(count(DISTINCT [title]) > 1, 'title', NULL),
        if(count(DISTINCT [video]) > 1, 'video', NULL),
        if(count(DISTINCT [vote_average]) > 1, 'vote_average', NULL),
        if(count(DISTINCT [vote_count]) > 1, 'vote_count', NULL)
    ) AS differing_columns
FROM films WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
