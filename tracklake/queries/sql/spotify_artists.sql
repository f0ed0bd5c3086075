SELECT * EXCLUDE (place) FROM ordered_spotify_artists
