SELECT DISTINCT title, id FROM films
