WITH marked AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM valid_items AS other
        WHERE other.run_date = own.run_date AND other.provider = own.provider
            AND other.track_id = own.track_id AND other.endpoint != own.endpoint
    ) AS alone
    FROM valid_items AS own
)
SELECT
    run_date, provider, endpoint,
    count(*) AS valid_items,
    count(DISTINCT track_id) AS tracks,
    count(*) FILTER (copy = 1) AS first_tracks,
    count(DISTINCT track_id) FILTER (alone) AS exclusive_tracks
FROM marked
GROUP BY ALL
