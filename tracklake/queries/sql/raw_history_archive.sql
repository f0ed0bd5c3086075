WITH keyed AS (
    SELECT
        entity, run_date, ordinal, loaded_at,
        run_date <= (SELECT max(run_date) - 7 FROM raw_documents) AS is_old,
        CASE
            WHEN entity = 'artists' THEN lower(regexp_replace(
                replace(trim(texts['artist_name'], ' '), 'İ', 'i̇'), '(\pL)Σ($|\PL)', '\1ς\2', 'g'
            ))
            WHEN entity = 'audio_features' OR texts['track_name'] IS NOT NULL THEN texts['track_id']
        END AS staged_key,
        count(*) AS copies
    FROM raw_fields
    GROUP BY ALL
)
SELECT
    entity, run_date, ordinal, loaded_at,
    CASE
        WHEN NOT is_old THEN 'raw'
        WHEN staged_key IS NOT NULL AND row_number() OVER (
            PARTITION BY entity, is_old, staged_key ORDER BY loaded_at DESC, run_date DESC, ordinal
        ) = 1 THEN 'raw'
        ELSE 'archive'
    END AS place,
    copies
FROM keyed
