-- The days that the raw tables start with.
SELECT
    entity, run_date,
    count(*) AS row_count,
    count(DISTINCT texts[if(entity = 'artists', 'artist_id', 'track_id')]) AS id_count,
    max(loaded_at) AS last_loaded_at
FROM raw_fields
GROUP BY ALL
