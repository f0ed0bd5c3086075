-- The spotify artist records, with the place that puts them in record order.
SELECT
    run_date, item_id AS artist_id, item_name AS artist_name,
    CASE WHEN coalesce(json_type(item, '$.genres'), 'ARRAY') = 'ARRAY' THEN concat(
        array_to_string([coalesce(g, '') FOR g IN json_extract_string(item, '$.genres[*]')], ', ')
    ) END AS genres,
    if(json_exists(item, '$.popularity'), try_cast(item.popularity AS BIGINT), 0) AS popularity,
    if(json_exists(item, '$.followers.total'), try_cast(item.followers.total AS BIGINT), 0) AS followers,
    item ->> '$.images[0].url' AS image_url,
    'spotify' AS source,
    run_date AS ingested_at,
    arrival AS place
FROM page_items
WHERE provider = 'spotify' AND endpoint = 'artists_batch'
    AND (run_date, item_id) IN (SELECT (run_date, artist_id) FROM credited_artist_ids)
QUALIFY row_number() OVER (PARTITION BY run_date, item_id ORDER BY arrival) = 1
