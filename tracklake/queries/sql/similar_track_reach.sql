WITH RECURSIVE reached (track_id, hops, origin_track_id) USING KEY (track_id) AS (
    SELECT track_id, 0, track_id FROM lastfm_tracks QUALIFY run_date = max(run_date) OVER ()
    UNION ALL
    SELECT link.track_id, min(hops) + 1, min(origin_track_id)
    FROM reached
    JOIN lastfm_items AS link ON link.request_arg = reached.track_id
    WHERE endpoint = 'similar_tracks' AND link.track_id NOT IN (SELECT track_id FROM recurring.reached)
    GROUP BY link.track_id
)
SELECT * FROM reached
