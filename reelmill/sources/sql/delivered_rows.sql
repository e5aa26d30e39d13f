-- The records of the delivered files as lists of cells; `is_header` marks each file's first.
delivered_records AS (
    SELECT
        source,
        file_id,
        line_no = min(line_no) OVER (PARTITION BY source, file_id) AS is_header,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
        ) AS cells
    FROM (
        SELECT 'ratings' AS source, file_id, line_no, line FROM rating_file_lines
        UNION ALL
        SELECT 'catalog', file_id, min(line_no), string_agg(line, chr(10) ORDER BY line_no)
        FROM (
            SELECT *, count(*) FILTER (quotes_before % 2 = 0)
                OVER (PARTITION BY file_id ORDER BY line_no) AS record
            FROM (
                SELECT
                    *,
                    length(line) - length(replace(line, '"', '')) AS quotes,
                    sum(quotes) OVER (PARTITION BY file_id ORDER BY line_no) - quotes AS quotes_before
                FROM film_file_lines
            )
        )
        GROUP BY file_id, record
    )
    WHERE trim(line, ' ') <> ''
),
delivered_rows AS (
    SELECT source, file_id, header.cells AS names, body.cells
    FROM delivered_records AS header JOIN delivered_records AS body USING (source, file_id)
    WHERE header.is_header AND NOT body.is_header
)
