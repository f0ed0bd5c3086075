SELECT
    run_date, track_id,
    item_name AS track_name,
    coalesce(try_cast(item.duration AS BIGINT), 0) * 1000 AS duration_ms,
    coalesce(try_cast(item.explicit_lyrics AS BOOLEAN), false) AS explicit,
    if(json_exists(item, '$.rank'), try_cast(item.rank AS BIGINT), 0) AS popularity,
    NULL::BIGINT AS track_number,
    item ->> 'preview' AS preview_url,
    coalesce(item ->> '$.album.id', '') AS album_id,
    if(json_exists(item, '$.album.title'), item ->> '$.album.title', '') AS album_name,
    'album' AS album_type,
    item ->> '$.album.release_date' AS release_date,
    coalesce(item ->> '$.artist.id', '') AS primary_artist_id,
    if(json_exists(item, '$.artist.name'), item ->> '$.artist.name', '') AS primary_artist_name,
    primary_artist_id AS all_artist_ids,
    'deezer' AS source,
    run_date AS ingested_at
FROM valid_items
WHERE provider = 'deezer' AND copy = 1
