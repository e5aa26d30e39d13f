SELECT
    id,
    row_number() OVER in_time AS version,
    change_id,
    make_timestamp(epoch_us(changed_at)) AS valid_from,
    lead(make_timestamp(epoch_us(changed_at))) OVER in_time AS valid_to,
    is_delete, title, release_date, genres
FROM (SELECT DISTINCT * FROM film_changes WHERE id IS NOT NULL)
WINDOW in_time AS (PARTITION BY id ORDER BY changed_at, change_id)
