SELECT
    entity, run_date,
    count(*) AS row_count, count(DISTINCT record_id) AS id_count, max(loaded_at) AS last_loaded_at
FROM landed_records
GROUP BY ALL
