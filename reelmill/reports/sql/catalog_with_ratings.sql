SELECT movieId, id, avg_rating, title, count_of_ratings
FROM films LEFT JOIN summary ON movieId = id
