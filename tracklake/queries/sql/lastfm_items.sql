-- lastfm's items with their ids and counts cleaned.
WITH stripped AS (
    SELECT *, [
        regexp_replace(coalesce(x, ''), '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')
        FOR x IN json_extract_string(
            item,
            ['$.mbid', '$.name', '$.artist.mbid', '$.artist.name', '$.duration', '$.playcount', '$.listeners']
        )
    ] AS parts
    FROM page_items
    WHERE provider = 'lastfm'
)
SELECT
    *,
    if(parts[1] != '', parts[1], lower('lfm:' || parts[4] || ':' || parts[2])) AS track_id,
    if(parts[1] != '', parts[1], lower('lfm:' || parts[2])) AS artist_id,
    nullif(parts[3], '') AS primary_artist_id,
    lower('lfm:' || parts[4]) AS artist_id_by_name,
    [if(regexp_full_match(x, '[-+]?\d+'), try_cast(x AS BIGINT), 0) FOR x IN parts[5:]] AS counts,
    counts[1] AS duration,
    counts[2] AS plays,
    counts[3] AS listeners
FROM stripped
