SELECT * EXCLUDE (place) FROM ordered_lastfm_artists
