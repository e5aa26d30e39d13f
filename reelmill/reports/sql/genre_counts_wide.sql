SELECT column_position, column_name, total FROM genre_columns
