SELECT
    file_id,
    cells[list_position(names, 'userId')] AS userId,
    cells[list_position(names, 'movieId')] AS movieId,
    cells[list_position(names, 'rating')] AS rating,
    cells[list_position(names, 'timestamp')] AS "timestamp"
FROM delivered_rows WHERE source = 'ratings'
