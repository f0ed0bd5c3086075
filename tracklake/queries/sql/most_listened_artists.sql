SELECT dimension_value AS artist, listener_count, track_count
FROM artist_leaderboard
QUALIFY row_number() OVER (ORDER BY listener_count DESC NULLS LAST, artist, track_count DESC) <= 20
