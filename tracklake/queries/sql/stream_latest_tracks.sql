SELECT * FROM stg_tracks
