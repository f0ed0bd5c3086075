SELECT
    opened.artist_name_key,
    if(closed.valid_from IS NULL, 'new', 'changed') AS change_type,
    opened.artist_surrogate_key,
    closed.artist_surrogate_key AS previous_surrogate_key,
    closed.valid_from AS previous_valid_from,
    CASE WHEN change_type = 'changed' THEN concat_ws(
        ',',
        if(concat(opened.genres_str) != concat(closed.genres_str), 'genres_str', NULL),
        if(opened.listener_count IS DISTINCT FROM closed.listener_count, 'listener_count', NULL),
        if(opened.follower_count IS DISTINCT FROM closed.follower_count, 'follower_count', NULL)
    ) END AS changed_fields
FROM artist_history AS opened
LEFT JOIN artist_history AS closed
    ON closed.artist_name_key = opened.artist_name_key AND closed.valid_to = opened.valid_from
WHERE opened.valid_from = (SELECT max(run_date) FROM raw_artists)
