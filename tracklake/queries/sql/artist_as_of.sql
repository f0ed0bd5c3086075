SELECT
    artist_name_key, artist_surrogate_key, artist_name, genres_str, primary_genre,
    listener_count, follower_count, valid_from, valid_to
FROM artist_history
WHERE valid_from <= DATE '2024-06-01'
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY artist_name_key)
