SELECT
    opened.valid_from,
    CASE
        WHEN closed.valid_from IS NULL THEN 'new_artist'
        WHEN opened.source IS DISTINCT FROM closed.source THEN 'other_source'
        WHEN opened.artist_id_raw IS DISTINCT FROM closed.artist_id_raw THEN 'other_id'
        WHEN nullif(opened.genres_str, '') IS DISTINCT FROM nullif(closed.genres_str, '')
            THEN 'genres'
        ELSE 'audience'
    END AS cause,
    count(*) AS versions
FROM artist_history AS opened
LEFT JOIN artist_history AS closed
    ON closed.artist_name_key = opened.artist_name_key AND closed.valid_to = opened.valid_from
GROUP BY ALL
