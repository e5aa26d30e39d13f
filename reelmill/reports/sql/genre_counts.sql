SELECT genre, count(*) AS movie_count FROM genre_elements GROUP BY genre
