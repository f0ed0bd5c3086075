WITH flagged AS (
    SELECT
        source,
        (artist_name_key IN (SELECT artist_name_key FROM stg_artists)) IS TRUE AS named,
        (artist_id IN (SELECT artist_id_raw FROM stg_artists)) IS TRUE AS identified,
        track_id IN (SELECT track_id FROM stg_audio_features) AS measured
    FROM stg_tracks
)
SELECT
    source,
    count(*) AS tracks,
    count(*) FILTER (named) AS by_name,
    count(*) FILTER (identified) AS by_id,
    count(*) FILTER (NOT named AND NOT identified) AS by_neither,
    count(*) FILTER (measured) AS with_features
FROM flagged
GROUP BY source
