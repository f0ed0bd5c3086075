SELECT * EXCLUDE (unique_tracks, landed) FROM provider_extract WHERE source = 'spotify'
