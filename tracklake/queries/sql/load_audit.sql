WITH calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM raw_documents
)
SELECT
    run_date,
    count(*) FILTER (entity = 'tracks') AS tracks,
    count(*) FILTER (entity = 'artists') AS artists,
    count(*) FILTER (entity = 'audio_features') AS audio_features,
    CASE count(DISTINCT entity) WHEN 0 THEN 'missing' WHEN 3 THEN 'complete' ELSE 'incomplete' END
        AS status,
    count(*) FILTER (loaded_at::DATE > run_date) AS late_rows,
    max(loaded_at) AS last_loaded_at
FROM calendar
LEFT JOIN raw_documents USING (run_date)
GROUP BY run_date
