WITH members AS (SELECT *, count(*) OVER (PARTITION BY provider, track_id) AS lists FROM playlist_members),
pairs AS (
    SELECT
        provider, a.track_id, b.track_id AS other_track_id,
        count(*) AS shared_playlists,
        count(*) / (a.lists + b.lists - count(*)) AS jaccard
    FROM members AS a
    JOIN members AS b USING (provider, request_arg)
    WHERE a.track_id != b.track_id
    GROUP BY provider, a.track_id, b.track_id, a.lists, b.lists
)
SELECT
    provider, track_id,
    row_number() OVER (
        PARTITION BY provider, track_id ORDER BY shared_playlists DESC, jaccard DESC, other_track_id
    )::INT AS partner_rank,
    other_track_id, shared_playlists, jaccard
FROM pairs
QUALIFY partner_rank <= 10
