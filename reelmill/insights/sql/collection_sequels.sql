WITH members AS (
    SELECT DISTINCT element_id AS collection_id, id
    FROM films JOIN cell_elements ON field = 'belongs_to_collection' AND cell = belongs_to_collection
    WHERE element_id IS NOT NULL
)
SELECT
    collection_id,
    id,
    (row_number() OVER release_order)::INT AS episode,
    released AS release_date,
    mean_rating,
    lag(mean_rating) OVER release_order AS previous_mean
FROM members
JOIN film USING (id)
LEFT JOIN (SELECT movieId AS id, avg(stars) AS mean_rating FROM votes GROUP BY movieId) USING (id)
WINDOW release_order AS (PARTITION BY collection_id ORDER BY released NULLS LAST, id)
