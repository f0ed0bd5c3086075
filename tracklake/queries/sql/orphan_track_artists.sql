SELECT
    artist_name_key, count(*) AS track_count, min(track_id) AS sample_track_id,
    max(run_date) AS last_run_date
FROM stg_tracks
ANTI JOIN stg_artists USING (artist_name_key)
WHERE artist_name_key IS NOT NULL
GROUP BY ALL
