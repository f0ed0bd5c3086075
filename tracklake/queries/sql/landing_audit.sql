WITH deliveries AS (
    SELECT
        run_date, delivery,
        count(*) AS files,
        count(*) FILTER (elements IS NULL) AS bad_files,
        coalesce(sum(len(elements)), 0)::BIGINT AS records,
        list(DISTINCT entity) AS present
    FROM landed_arrays
    GROUP BY ALL
)
SELECT
    * EXCLUDE (present),
    concat(array_to_string(
        [e FOR e IN ['artists', 'audio_features', 'tracks'] IF NOT list_contains(present, e)], ','
    )) AS missing_entities,
    len(present) = 3 AND bad_files = 0 AS loadable,
    loadable AND delivery = max(delivery) OVER (PARTITION BY run_date, loadable) AS chosen
FROM deliveries
