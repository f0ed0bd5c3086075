-- The raw rows that extraction gives for the accepted days. A provider's tracks and features are
-- unique by their staging key, so only the artists' order matters.
WITH artist_records AS (
    SELECT * FROM ordered_lastfm_artists
    UNION ALL SELECT * FROM ordered_deezer_artists
    UNION ALL SELECT * FROM ordered_spotify_artists
),
records AS (
    SELECT run_date, source, 'artists' AS entity, artist_id AS id, place, to_json(r) AS record
    FROM (SELECT * REPLACE (string_split(genres, ', ') AS genres) FROM artist_records) AS r
    UNION ALL SELECT run_date, source, 'tracks', track_id, [], to_json(r) FROM lastfm_tracks AS r
    UNION ALL SELECT run_date, source, 'tracks', track_id, [], to_json(r) FROM deezer_tracks AS r
    UNION ALL SELECT run_date, source, 'tracks', track_id, [], to_json(r) FROM spotify_tracks AS r
    UNION ALL
    SELECT run_date, source, 'audio_features', track_id, [], to_json(r) FROM placeholder_features AS r
    UNION ALL
    SELECT run_date, source, 'audio_features', track_id, [], to_json(r) FROM spotify_features AS r
),
captures AS (SELECT run_date, max(fetched_at) AS loaded_at FROM api_responses GROUP BY ALL)
SELECT
    entity, source, id, record::VARCHAR AS raw_data, loaded_at, run_date,
    row_number() OVER (
        PARTITION BY entity, run_date
        ORDER BY list_position(['spotify', 'deezer', 'lastfm'], source), place
    ) AS ordinal
FROM records
JOIN provider_extract USING (run_date, source)
JOIN captures USING (run_date)
WHERE landed
