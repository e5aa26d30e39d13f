SELECT movieId, avg_rating, count_of_ratings FROM summary
