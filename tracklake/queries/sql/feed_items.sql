-- The items that the track feeds keep.
SELECT i.*
FROM page_items AS i
JOIN pages_read AS p USING (request_id, page)
WHERE NOT failed AND (feed != 'spotify playlist_tracks' OR entries_before + entry_number <= 500)
