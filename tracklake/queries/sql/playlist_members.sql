-- The valid tracks that each playlist has held on any day.
SELECT DISTINCT provider, request_arg, track_id
FROM valid_items
WHERE endpoint = 'playlist_tracks' AND request_arg IS NOT NULL
