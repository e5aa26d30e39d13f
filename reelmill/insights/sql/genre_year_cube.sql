WITH rated AS (
    SELECT id, year(released)::INT AS release_year, stars FROM film LEFT JOIN votes ON movieId = id
),
groups AS (
    SELECT
        if(grouping(release_year) = 0, 'year_genre', 'genre') AS level, release_year, genre,
        count(DISTINCT id) AS film_count, count(stars) AS rating_count, avg(stars) AS mean_rating
    FROM rated LEFT JOIN film_genres USING (id)
    GROUP BY GROUPING SETS ((release_year, genre), (genre))
    UNION ALL
    SELECT
        if(grouping(release_year) = 0, 'year', 'all'), release_year, NULL,
        count(DISTINCT id), count(stars), avg(stars)
    FROM rated
    GROUP BY ROLLUP (release_year)
)
SELECT * FROM groups WHERE film_count > 0
