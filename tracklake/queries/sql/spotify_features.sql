SELECT
    run_date, item_id AS track_id,
    unnest(from_json(item, '{
        "danceability": "DOUBLE", "energy": "DOUBLE", "loudness": "DOUBLE", "speechiness": "DOUBLE",
        "acousticness": "DOUBLE", "instrumentalness": "DOUBLE", "liveness": "DOUBLE",
        "valence": "DOUBLE", "tempo": "DOUBLE", "time_signature": "BIGINT", "key": "BIGINT",
        "mode": "BIGINT", "duration_ms": "BIGINT"
    }')),
    'spotify' AS source,
    run_date AS ingested_at
FROM page_items
WHERE provider = 'spotify' AND endpoint = 'audio_features'
    AND (run_date, item_id) IN (SELECT (run_date, track_id) FROM spotify_tracks)
QUALIFY row_number() OVER (PARTITION BY run_date, item_id ORDER BY arrival) = 1
