SELECT count(*) AS count_of_distinct_{noun} FROM (SELECT DISTINCT title, id FROM films)
