SELECT
    p.run_date, p.provider, p.endpoint, request_id,
    count(DISTINCT page) AS pages_read,
    count(i.position) AS item_count,
    bool_or(p.failed) AS failed
FROM pages_read AS p
LEFT JOIN feed_items AS i USING (request_id, page)
WHERE feed IN ('spotify search_tracks', 'spotify playlist_tracks', 'deezer search_tracks')
GROUP BY ALL
