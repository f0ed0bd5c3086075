SELECT track_id, track_name, artist_name, play_count, popularity_normalised
FROM stg_tracks
QUALIFY row_number() OVER (ORDER BY play_count DESC NULLS LAST, track_id) <= 20
