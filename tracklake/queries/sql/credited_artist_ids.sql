WITH credits AS (
    SELECT
        run_date, track_id,
        item ->> '$.artists[0].id' AS primary_id,
        unnest(json_extract_string(item, '$.artists[*].id')) AS artist_id
    FROM valid_items
    WHERE provider = 'spotify' AND copy = 1
)
SELECT
    c.run_date, artist_id,
    count(DISTINCT track_id) AS track_count,
    count(DISTINCT track_id) FILTER (artist_id = primary_id) AS primary_count,
    count(i.item_id) > 0 AS fetched
FROM credits AS c
LEFT JOIN page_items AS i
    ON i.provider = 'spotify' AND i.endpoint = 'artists_batch'
    AND i.run_date = c.run_date AND i.item_id = artist_id
WHERE artist_id IS NOT NULL
GROUP BY ALL
