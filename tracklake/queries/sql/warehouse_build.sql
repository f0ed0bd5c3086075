SELECT 'staging' AS layer, 'stg_tracks' AS model, 'view' AS stored_as, count(*) AS row_count,
    max(run_date) AS last_date
FROM stg_tracks
UNION ALL SELECT 'staging', 'stg_artists', 'view', count(*), max(run_date) FROM stg_artists
UNION ALL SELECT 'staging', 'stg_audio_features', 'view', count(*), max(run_date) FROM stg_audio_features
UNION ALL SELECT 'marts', 'dim_artists', 'incremental', count(*), max(valid_from) FROM dim_artists_initial
UNION ALL SELECT 'marts', 'fct_audio_features', 'table', count(*), max(run_date) FROM fct_audio_features
UNION ALL SELECT 'marts', 'mart_audio_trends', 'table', count(*), NULL FROM mart_audio_trends
