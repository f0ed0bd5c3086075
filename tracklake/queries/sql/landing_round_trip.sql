SELECT DISTINCT
    run_date, ordinal,
    texts['artist_id'] AS artist_id,
    texts['artist_name'] AS artist_name,
    if(kinds['genres'] = 'ARRAY', json_array_length(doc, '$.genres'), NULL)::INTEGER AS genre_count,
    CASE WHEN kinds['genres'] = 'ARRAY' THEN concat(
        array_to_string([coalesce(g, '') FOR g IN json_extract_string(doc, '$.genres[*]')], ', ')
    ) END AS genres_str,
    integers['popularity'] AS popularity,
    integers['followers'] AS followers,
    texts['image_url'] AS image_url,
    texts['source'] AS source,
    dates['ingested_at'] AS ingested_at
FROM raw_fields
WHERE entity = 'artists' AND doc IS NOT NULL
