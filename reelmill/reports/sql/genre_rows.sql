SELECT id, genre_id, genre FROM genre_elements
