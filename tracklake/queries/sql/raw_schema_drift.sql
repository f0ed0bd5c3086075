WITH keys AS (SELECT entity, texts['source'] AS source, run_date, unnest(fields) AS f FROM raw_fields)
SELECT
    entity, source,
    f.name AS key_name,
    CASE
        WHEN f.kind = 'VARCHAR' THEN 'string'
        WHEN f.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(f.kind)
    END AS json_type,
    count(*) AS row_count,
    min(run_date) AS first_run_date,
    max(run_date) AS last_run_date
FROM keys
GROUP BY ALL
