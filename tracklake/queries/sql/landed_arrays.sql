-- The files of known entities, with their elements if they hold a valid array.
SELECT
    *,
    CASE WHEN json_type(try_cast(content AS JSON)) = 'ARRAY' THEN json_extract(content, '$[*]') END
        AS elements,
    max(landed_at) OVER (PARTITION BY run_date, delivery) AS loaded_at
FROM landing_files
WHERE entity IN ('tracks', 'artists', 'audio_features')
