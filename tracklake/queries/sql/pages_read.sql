-- The pages of each track feed up to its stop, with the entries before each and whether it failed.
WITH counted AS (
    SELECT
        *,
        provider || ' ' || endpoint AS feed,
        sum(entry_count) OVER (PARTITION BY run_date, provider, endpoint, request_id ORDER BY page)
            AS collected,
        coalesce(
            json_extract_string(doc, if(feed = 'spotify search_tracks', '$.tracks.next', '$.next')), ''
        ) = '' AS no_next
    FROM final_pages
    WHERE feed IN (
        'lastfm top_tracks', 'deezer chart_tracks', 'deezer genre_chart', 'deezer playlist_tracks',
        'deezer search_tracks', 'spotify search_tracks', 'spotify playlist_tracks'
    )
),
judged AS (
    SELECT
        *,
        outcome != 'usable' OR CASE feed
            WHEN 'spotify search_tracks' THEN no_next OR entry_count = 0 OR collected >= 200
            WHEN 'spotify playlist_tracks' THEN no_next OR elements IS NULL OR collected >= 500
            WHEN 'deezer search_tracks'
                THEN no_next OR entry_count < greatest(coalesce(page_limit, 50), 1)
            ELSE false
        END AS stops
    FROM counted
),
reached AS (
    SELECT * FROM judged
    QUALIFY sum(stops::INT) OVER (PARTITION BY run_date, feed, request_id ORDER BY page) = stops::INT
)
SELECT
    run_date, provider, endpoint, feed, request_id, page,
    collected - entry_count AS entries_before,
    bool_or(outcome != 'usable') OVER (PARTITION BY run_date, feed, request_id) AS failed
FROM reached
