SELECT
    run_date, ordinal, loaded_at,
    texts['track_id'] AS track_id,
    texts['track_name'] AS track_name,
    integers['duration_ms'] AS duration_ms,
    booleans['explicit'] AS explicit,
    integers['popularity'] AS popularity,
    integers['track_number'] AS track_number,
    texts['album_id'] AS album_id,
    texts['release_date'] AS release_date,
    texts['primary_artist_id'] AS primary_artist_id,
    texts['primary_artist_name'] AS primary_artist_name,
    texts['source'] AS source,
    dates['ingested_at'] AS ingested_at
FROM raw_fields
WHERE entity = 'tracks'
