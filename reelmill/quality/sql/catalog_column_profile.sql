WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT true AS is_row, * FROM films UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    GROUP BY column_name, value
)
SELECT
    column_name,
    -- Without the one all-null row that keeps the columns of an empty catalog listed.
    (sum(n) FILTER (value IS NULL) - 1)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
    count(value) AS distinct_count,
    max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted GROUP BY column_name
