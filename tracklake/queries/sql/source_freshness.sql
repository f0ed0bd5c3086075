WITH aged AS (
    SELECT *, max(run_date) OVER () - run_date AS age
    FROM (
        SELECT 'tracks' AS entity, source, run_date FROM stg_tracks
        UNION ALL SELECT 'artists', source, run_date FROM stg_artists
        UNION ALL SELECT 'audio_features', source, run_date FROM stg_audio_features
    )
)
SELECT
    entity, source,
    max(run_date) AS last_run_date,
    min(age)::INT AS days_behind,
    count(*) AS staged_rows,
    count(*) FILTER (age > 7) AS stale_rows
FROM aged
GROUP BY ALL
