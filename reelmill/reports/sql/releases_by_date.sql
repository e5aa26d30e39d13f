SELECT release_date, count(id) AS {noun}_released FROM films GROUP BY release_date
