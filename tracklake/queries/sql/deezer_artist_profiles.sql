SELECT
    run_date, item_id AS artist_id, item_name AS artist_name, '' AS genres,
    if(json_exists(item, '$.nb_fan'), try_cast(item.nb_fan AS BIGINT), 0) AS popularity,
    popularity AS followers,
    if((item ->> 'picture_medium') != '', item ->> 'picture_medium', item ->> 'picture') AS image_url,
    'deezer' AS source,
    run_date AS ingested_at
FROM page_items
WHERE provider = 'deezer' AND endpoint = 'artist' AND item_id NOT IN ('', '0') AND item_name != ''
QUALIFY row_number() OVER (PARTITION BY run_date, item_id ORDER BY arrival) = 1
