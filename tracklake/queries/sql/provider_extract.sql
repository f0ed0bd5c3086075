WITH records AS (
    SELECT run_date, source, 'tracks' AS entity FROM placeholder_features
    UNION ALL SELECT run_date, source, 'tracks' FROM spotify_tracks
    UNION ALL SELECT run_date, source, 'artists' FROM lastfm_artists
    UNION ALL SELECT run_date, source, 'artists' FROM deezer_artists
    UNION ALL SELECT run_date, source, 'artists' FROM spotify_artists
    UNION ALL SELECT run_date, source, 'audio_features' FROM placeholder_features
    UNION ALL SELECT run_date, source, 'audio_features' FROM spotify_features
    UNION ALL SELECT run_date, provider, if(is_final AND outcome = 'usable', '/' || endpoint, '')
    FROM judged_attempts
)
SELECT
    run_date, source,
    count(*) FILTER (entity = 'tracks') AS unique_tracks,
    CASE source
        WHEN 'lastfm' THEN bool_or(entity = '/top_tracks') AND bool_or(entity = '/top_artists')
        WHEN 'deezer' THEN unique_tracks >= 50
        ELSE true
    END AS landed,
    if(landed, unique_tracks, 0) AS tracks,
    if(landed, count(*) FILTER (entity = 'artists'), 0) AS artists,
    if(landed, count(*) FILTER (entity = 'audio_features'), 0) AS audio_features
FROM records
WHERE source IN ('spotify', 'deezer', 'lastfm')
GROUP BY run_date, source
