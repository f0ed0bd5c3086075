SELECT
    entity, run_date,
    texts[if(entity = 'artists', 'artist_id', 'track_id')] AS record_id,
    count(*) AS row_count,
    count(DISTINCT ordinal) AS ordinals,
    count(DISTINCT raw_data) AS payloads
FROM raw_fields
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
