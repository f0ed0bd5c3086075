-- The lastfm artist records, with the place that puts them in record order.
WITH candidates AS (
    SELECT
        1 AS list, arrival, run_date, artist_id,
        if(json_exists(item, '$.name'), item_name, '') AS artist_name, plays, listeners
    FROM lastfm_items
    WHERE endpoint = 'top_artists'
    UNION ALL
    SELECT
        2, arrival, run_date, coalesce(primary_artist_id, artist_id_by_name),
        item ->> '$.artist.name', 0, 0
    FROM lastfm_items
    WHERE (item ->> '$.artist.name') != '' AND arrival IN (SELECT arrival FROM valid_items WHERE copy = 1)
)
SELECT
    run_date, artist_id, artist_name, '' AS genres, plays AS popularity, listeners AS followers,
    NULL::VARCHAR AS image_url, 'lastfm' AS source, run_date AS ingested_at,
    list_prepend(list, arrival) AS place
FROM candidates
QUALIFY row_number() OVER (PARTITION BY run_date, artist_id ORDER BY list, arrival) = 1
