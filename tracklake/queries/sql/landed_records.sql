-- The records of the chosen deliveries; raw_data may be spaced and ordered in any way.
WITH placed AS (
    SELECT
        entity, run_date, file_id, loaded_at,
        unnest(elements) AS record,
        generate_subscripts(elements, 1) AS position
    FROM landed_arrays
    JOIN landing_audit USING (run_date, delivery)
    WHERE chosen
)
SELECT
    entity, run_date,
    row_number() OVER (PARTITION BY entity, run_date ORDER BY file_id, position) - 1 AS ordinal,
    file_id, loaded_at,
    json_extract_string(record, if(entity = 'artists', '$.artist_id', '$.track_id')) AS record_id,
    coalesce(record::VARCHAR, 'null') AS raw_data
FROM placed
