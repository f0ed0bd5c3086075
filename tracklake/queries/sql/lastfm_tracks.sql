SELECT
    run_date, track_id,
    if(json_exists(item, '$.name'), item_name, '') AS track_name,
    duration AS duration_ms,
    false AS explicit,
    plays AS popularity,
    NULL::BIGINT AS track_number,
    NULL::VARCHAR AS preview_url,
    NULL::VARCHAR AS album_id,
    NULL::VARCHAR AS album_name,
    NULL::VARCHAR AS album_type,
    NULL::VARCHAR AS release_date,
    primary_artist_id,
    item ->> '$.artist.name' AS primary_artist_name,
    coalesce(item ->> '$.artist.mbid', '') AS all_artist_ids,
    'lastfm' AS source,
    run_date AS ingested_at
FROM lastfm_items
WHERE arrival IN (SELECT arrival FROM valid_items WHERE copy = 1)
