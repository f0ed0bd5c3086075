-- Every identified feature record as a staged row, ranked by recency overall and within its day.
SELECT
    texts['track_id'] AS track_id,
    doubles['danceability'] AS danceability,
    doubles['energy'] AS energy,
    doubles['loudness'] AS loudness_db,
    doubles['speechiness'] AS speechiness,
    doubles['acousticness'] AS acousticness,
    doubles['instrumentalness'] AS instrumentalness,
    doubles['liveness'] AS liveness,
    doubles['valence'] AS valence,
    doubles['tempo'] AS tempo_bpm,
    doubles['tempo'] AS effective_tempo_bpm,
    integers['key'] AS musical_key,
    integers['mode'] AS musical_mode,
    coalesce(MAP {0: 'Minor', 1: 'Major'}[integers['mode']], 'Unknown') AS key_mode_label,
    integers['time_signature'] AS time_signature,
    CASE
        WHEN texts['source'] = 'lastfm' THEN try(coalesce(integers['duration_ms'], 0) * 1000)
        ELSE integers['duration_ms']
    END AS duration_ms,
    NULL::DOUBLE AS bpm_deezer,
    NULL::BIGINT AS deezer_rank,
    texts['source'] AS source,
    dates['ingested_at'] AS ingested_at,
    run_date,
    row_number() OVER (
        PARTITION BY texts['track_id'] ORDER BY loaded_at DESC, run_date DESC, ordinal
    ) AS recency,
    row_number() OVER (
        PARTITION BY texts['track_id'], run_date ORDER BY loaded_at DESC, ordinal
    ) AS day_recency
FROM raw_fields
WHERE entity = 'audio_features' AND texts['track_id'] IS NOT NULL
