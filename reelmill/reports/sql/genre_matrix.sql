SELECT
    id,
    count(*) FILTER (genre = 'Melodrama') AS Melodrama,
    count(*) FILTER (genre = 'Farce') AS Farce,
    count(*) FILTER (genre = 'Suspense') AS Suspense,
    count(*) FILTER (genre = 'Caper') AS Caper,
    count(*) FILTER (genre = 'Fable') AS Fable,
    count(*) FILTER (genre = 'Opera') AS Opera
FROM genre_elements GROUP BY id
