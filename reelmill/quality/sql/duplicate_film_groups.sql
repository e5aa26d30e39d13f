SELECT id, group_id, group_size FROM film_groups
