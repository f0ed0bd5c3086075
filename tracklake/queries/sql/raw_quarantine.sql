WITH expectations (entity, required, whole, fractional, flags) AS (
    VALUES
        ('tracks', ['track_id', 'track_name'], ['duration_ms', 'popularity', 'track_number'], [], ['explicit']),
        ('artists', ['artist_name'], ['popularity', 'followers'], [], []),
        (
            'audio_features', ['track_id'], ['duration_ms', 'time_signature', 'key', 'mode'],
            [
                'danceability', 'energy', 'loudness', 'speechiness', 'acousticness',
                'instrumentalness', 'liveness', 'valence', 'tempo'
            ],
            []
        )
),
examined AS (
    SELECT
        entity, run_date, ordinal, doc,
        [k FOR k IN required IF texts[k] IS NULL] AS missing,
        [
            f.name FOR f IN fields IF f.kind != 'NULL' AND (
                (list_contains(whole, f.name) AND integers[f.name] IS NULL)
                OR (list_contains(fractional, f.name) AND doubles[f.name] IS NULL)
                OR (list_contains(flags, f.name) AND booleans[f.name] IS NULL)
                OR (f.name = 'ingested_at' AND dates[f.name] IS NULL)
            )
        ] AS unreadable
    FROM raw_fields
    JOIN expectations USING (entity)
)
SELECT DISTINCT
    entity, run_date, ordinal,
    CASE WHEN doc IS NULL THEN 'not_object' WHEN missing != [] THEN 'missing_key' ELSE 'bad_value' END
        AS reason,
    if(doc IS NULL, NULL, array_to_string(list_sort(if(missing != [], missing, unreadable)), ','))
        AS bad_keys
FROM examined
WHERE missing != [] OR unreadable != []
