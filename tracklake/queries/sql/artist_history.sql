WITH openings AS (
    SELECT * EXCLUDE (recency, valid_to, is_current)
    FROM artist_snapshots
    QUALIFY artist_surrogate_key IS DISTINCT FROM
        lag(artist_surrogate_key) OVER (PARTITION BY artist_name_key ORDER BY valid_from)
)
SELECT
    *,
    (
        SELECT min(later.valid_from) FROM openings AS later
        WHERE later.artist_name_key = own.artist_name_key AND later.valid_from > own.valid_from
    ) AS valid_to,
    valid_from = max(valid_from) OVER (PARTITION BY artist_name_key) AS is_current
FROM openings AS own
