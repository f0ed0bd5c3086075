SELECT
    run_date, track_id,
    item_name AS track_name,
    item.duration_ms::BIGINT AS duration_ms,
    if(json_exists(item, '$.explicit'), try_cast(item.explicit AS BOOLEAN), false) AS explicit,
    item.popularity::BIGINT AS popularity,
    try_cast(item.track_number AS BIGINT) AS track_number,
    item ->> 'preview_url' AS preview_url,
    item ->> '$.album.id' AS album_id,
    item ->> '$.album.name' AS album_name,
    item ->> '$.album.album_type' AS album_type,
    item ->> '$.album.release_date' AS release_date,
    item ->> '$.artists[0].id' AS primary_artist_id,
    item ->> '$.artists[0].name' AS primary_artist_name,
    array_to_string(
        [coalesce(json_extract_string(a, '$.id'), '') FOR a IN json_extract(item, '$.artists[*]')], ','
    ) AS all_artist_ids,
    'spotify' AS source,
    run_date AS ingested_at
FROM valid_items
WHERE provider = 'spotify' AND copy = 1
