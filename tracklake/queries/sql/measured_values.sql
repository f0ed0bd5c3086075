-- The nine continuous measures of each fully measured track, one per row.
UNPIVOT (
    SELECT
        track_id, danceability, energy, loudness_db, speechiness, acousticness, instrumentalness,
        liveness, valence, tempo_bpm
    FROM stg_audio_features
    WHERE loudness_db IS NOT NULL AND tempo_bpm > 0
        AND COLUMNS('^(danceability|energy|valence|.*ness)$') BETWEEN 0 AND 1
)
ON COLUMNS(* EXCLUDE track_id) INTO NAME measure VALUE x
