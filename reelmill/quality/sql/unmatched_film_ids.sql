WITH ids AS (
    SELECT 'never_rated' AS problem, id, count(*) AS row_count FROM films WHERE id IS NOT NULL GROUP BY id
    UNION ALL
    SELECT 'not_in_catalog', movieId, count(*) FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
)
SELECT
    id,
    problem,
    row_count,
    EXISTS (
        SELECT 1 FROM ids AS other
        WHERE other.problem <> ids.problem
            AND ltrim(trim(other.id, ' '), '0') = ltrim(trim(ids.id, ' '), '0')
    ) AS near_match
FROM ids
QUALIFY count(*) OVER (PARTITION BY id) = 1
