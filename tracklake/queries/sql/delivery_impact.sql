WITH stored AS (
    SELECT DISTINCT
        entity, run_date, texts[if(entity = 'artists', 'artist_id', 'track_id')] AS record_id, 1 AS was
    FROM raw_fields
    WHERE run_date IN (SELECT run_date FROM landing_audit WHERE chosen)
),
delivered AS (SELECT DISTINCT entity, run_date, record_id, 1 AS will FROM landed_records)
SELECT
    entity, run_date,
    count(*) - count(was) AS added, count(was + will) AS kept, count(*) - count(will) AS lost
FROM stored
FULL JOIN delivered USING (entity, run_date, record_id)
WHERE record_id IS NOT NULL
GROUP BY ALL
