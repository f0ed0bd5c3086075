SELECT * EXCLUDE (unique_tracks) FROM provider_extract WHERE source = 'lastfm'
