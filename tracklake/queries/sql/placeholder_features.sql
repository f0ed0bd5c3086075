WITH tracks AS (SELECT * FROM lastfm_tracks UNION ALL SELECT * FROM deezer_tracks)
SELECT
    run_date, source, track_id,
    unnest(NULL::STRUCT(
        danceability DOUBLE, energy DOUBLE, loudness DOUBLE, speechiness DOUBLE, acousticness DOUBLE,
        instrumentalness DOUBLE, liveness DOUBLE, valence DOUBLE, tempo DOUBLE,
        time_signature BIGINT, key BIGINT, mode BIGINT
    )),
    duration_ms,
    NULL::DOUBLE AS bpm,
    if(source = 'deezer', explicit, NULL) AS explicit,
    if(source = 'deezer', popularity, NULL) AS rank,
    ingested_at
FROM tracks
