-- Every standard rule against every row of its model.
WITH model_rows AS (
    SELECT 'stg_tracks' AS model, track_id AS row_key, to_json(t) AS doc FROM stg_tracks AS t
    UNION ALL SELECT 'stg_artists', artist_name_key, to_json(t) FROM stg_artists AS t
    UNION ALL SELECT 'stg_audio_features', track_id, to_json(t) FROM stg_audio_features AS t
    UNION ALL SELECT 'dim_artists', NULL, to_json(t) FROM dim_artists_initial AS t
    UNION ALL SELECT 'fct_audio_features', NULL, to_json(t) FROM fct_audio_features AS t
    UNION ALL SELECT 'mart_audio_trends', NULL, to_json(t) FROM mart_audio_trends AS t
),
declared (model, rule, column_names, low, high, listed) AS (
    VALUES
        ('stg_tracks', 'not_null', ['track_id', 'track_name', 'artist_id', 'duration_ms', 'source'], 0, 0, []),
        ('stg_tracks', 'unique', ['track_id'], 0, 0, []),
        ('stg_tracks', 'accepted_range', ['duration_ms'], 1000, 7200000, []),
        ('stg_tracks', 'accepted_range', ['play_count'], 0, 999999999, []),
        ('stg_tracks', 'accepted_range', ['popularity_score'], 0, 100, []),
        ('stg_tracks', 'accepted_values', ['source'], 0, 0, ['spotify', 'deezer', 'lastfm']),
        ('stg_artists', 'not_null', ['artist_id_raw', 'artist_name'], 0, 0, []),
        ('stg_artists', 'unique', ['artist_id_raw'], 0, 0, []),
        ('stg_audio_features', 'not_null', ['track_id'], 0, 0, []),
        ('stg_audio_features', 'unique', ['track_id'], 0, 0, []),
        ('stg_audio_features', 'accepted_range', ['danceability', 'energy', 'valence'], 0, 1, []),
        ('dim_artists', 'not_null', ['artist_surrogate_key', 'artist_id_raw', 'artist_name'], 0, 0, []),
        ('dim_artists', 'not_null', ['is_current', 'valid_from'], 0, 0, []),
        ('dim_artists', 'unique', ['artist_surrogate_key'], 0, 0, []),
        ('dim_artists', 'accepted_values', ['is_current'], 0, 0, ['true', 'false']),
        ('fct_audio_features', 'not_null', ['track_id', 'artist_id', 'track_name', 'run_date'], 0, 0, []),
        ('mart_audio_trends', 'not_null', ['agg_type', 'dimension_value'], 0, 0, []),
        (
            'mart_audio_trends', 'accepted_values', ['agg_type'], 0, 0,
            ['top_artists', 'genre_profile', 'era_trends', 'pipeline_health']
        )
),
cells AS (
    SELECT *, json_extract_string(doc, '/' || column_name) AS cell
    FROM (SELECT *, unnest(column_names) AS column_name FROM declared)
    LEFT JOIN model_rows USING (model)
)
SELECT
    model, column_name, rule, row_key, cell,
    CASE
        WHEN cell IS NULL THEN rule = 'not_null' AND doc IS NOT NULL
        WHEN rule = 'unique' THEN count(*) OVER (PARTITION BY model, column_name, rule, cell) > 1
        WHEN rule = 'accepted_range' THEN cell::DOUBLE NOT BETWEEN low AND high
        WHEN rule = 'accepted_values' THEN NOT list_contains(listed, cell)
    END AS broken
FROM cells
