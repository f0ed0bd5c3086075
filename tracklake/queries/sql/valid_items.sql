-- The feed items that pass their provider's validation; copy is 1 for a track's first of the day.
WITH valid AS (
    SELECT f.*, l.track_id FROM feed_items AS f JOIN lastfm_items AS l USING (request_id, page, position)
    UNION ALL
    SELECT *, item_id FROM feed_items
    WHERE item_id != '' AND item_name != '' AND CASE provider
        WHEN 'deezer' THEN item_id != '0'
        WHEN 'spotify' THEN json_array_length(item.artists) > 0
            AND len(json_keys(item.album)) > 0
            AND try_cast(item.duration_ms AS BIGINT) != 0
            AND try_cast(item.popularity AS BIGINT) != 0
    END
)
SELECT *, row_number() OVER (PARTITION BY run_date, provider, track_id ORDER BY arrival) AS copy
FROM valid
