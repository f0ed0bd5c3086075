WITH runs AS (
    SELECT * EXCLUDE (recency), valid_from = (SELECT max(run_date) FROM raw_artists) AS incoming
    FROM artist_snapshots
    QUALIFY recency = min(recency) OVER (
        PARTITION BY artist_name_key, valid_from = (SELECT max(run_date) FROM raw_artists)
    )
)
SELECT
    * EXCLUDE (incoming),
    CASE
        WHEN NOT incoming THEN 'kept'
        WHEN count(*) OVER same_key = 2 THEN 'replaced'
        ELSE 'inserted'
    END AS action
FROM runs
WINDOW same_key AS (PARTITION BY artist_surrogate_key)
QUALIFY incoming = max(incoming) OVER same_key
