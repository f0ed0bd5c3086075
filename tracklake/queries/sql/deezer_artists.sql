SELECT * EXCLUDE (place) FROM ordered_deezer_artists
