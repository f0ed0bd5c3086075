WITH tagged AS (
    SELECT DISTINCT artist_name_key, unnest(genres) AS genre FROM artist_candidates WHERE recency = 1
)
SELECT
    genre, source,
    row_number() OVER (PARTITION BY genre, source ORDER BY play_count DESC NULLS LAST, track_id)::INT
        AS genre_rank,
    track_id, track_name, artist_name, play_count, popularity_normalised
FROM stg_tracks
JOIN tagged USING (artist_name_key)
WHERE genre != ''
QUALIFY genre_rank <= 10
