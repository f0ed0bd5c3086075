WITH listed AS (
    SELECT
        item_id AS album_id, item_name AS album_name, item ->> 'album_type' AS album_type,
        item ->> 'release_date' AS stated,
        CASE
            WHEN regexp_full_match(stated, '\d{4}(-\d\d(-\d\d)?)?') AND stated >= '0001'
            THEN try_cast(left(stated || '-01-01', 10) AS DATE)
        END AS release_date,
        min(run_date) OVER (PARTITION BY item_id) AS first_listed
    FROM page_items
    WHERE provider = 'spotify' AND endpoint = 'new_releases'
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY run_date DESC, request_id, page, position
    ) = 1
),
tracked AS (
    SELECT
        album_id, album_name, album_type, release_date,
        count(*) OVER album AS tracks,
        count(DISTINCT nullif(artist_name_key, '')) OVER album AS artists,
        sum(duration_ms) OVER album AS total_duration_ms,
        first_value(track_id) OVER (
            PARTITION BY album_id ORDER BY play_count DESC NULLS LAST, track_id
        ) AS top_track_id
    FROM stg_tracks
    WINDOW album AS (PARTITION BY album_id)
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY run_date DESC, track_id) = 1
)
SELECT
    album_id,
    if(tracks > 0, t.album_name, l.album_name) AS album_name,
    if(tracks > 0, t.album_type, l.album_type) AS album_type,
    if(tracks > 0, t.release_date, l.release_date) AS release_date,
    first_listed, coalesce(tracks, 0) AS track_count, coalesce(artists, 0) AS artist_count,
    total_duration_ms, top_track_id
FROM tracked AS t FULL JOIN listed AS l USING (album_id)
WHERE album_id != ''
