-- Every item of every usable page; entry_number counts the page's entries from 1.
WITH placed AS (
    SELECT
        request_id, page, run_date, provider, endpoint, request_arg, feed_rank,
        unnest(elements) AS entry,
        (generate_subscripts(elements, 1) - 1)::INTEGER AS position
    FROM final_pages
),
entries AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY request_id, page ORDER BY position) AS entry_number,
        if(provider = 'spotify' AND endpoint = 'playlist_tracks', entry.track, entry) AS item
    FROM placed
    WHERE len(json_keys(entry)) > 0
)
SELECT
    *,
    [feed_rank, request_id, page, position] AS arrival,
    json_extract_string(item, if(provider = 'lastfm', '$.mbid', '$.id')) AS item_id,
    json_extract_string(
        item, if(provider = 'deezer' AND endpoint != 'artist', '$.title', '$.name')
    ) AS item_name
FROM entries
WHERE len(json_keys(item)) > 0
