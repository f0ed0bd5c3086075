WITH songs AS (SELECT *, lower(trim(track_name, ' ')) AS title FROM stg_tracks),
matches AS (
    SELECT
        own.track_id,
        other.track_id AS matched_track_id,
        if(own.duration_ms > 0 AND other.duration_ms > 0, abs(own.duration_ms - other.duration_ms), NULL)
            AS duration_gap_ms
    FROM songs AS own
    JOIN songs AS other USING (artist_name_key, title)
    WHERE coalesce(other.source, 'spotify') = 'spotify' AND artist_name_key != '' AND title != ''
        AND coalesce(duration_gap_ms, 0) <= 2000
    QUALIFY row_number() OVER (
        PARTITION BY own.track_id ORDER BY duration_gap_ms NULLS LAST, other.track_id
    ) = 1
)
SELECT
    t.track_id, t.source, matched_track_id, duration_gap_ms, danceability, energy, valence, tempo_bpm
FROM stg_tracks AS t
LEFT JOIN matches USING (track_id)
LEFT JOIN stg_audio_features AS f ON f.track_id = matched_track_id
WHERE t.source IN ('lastfm', 'deezer')
