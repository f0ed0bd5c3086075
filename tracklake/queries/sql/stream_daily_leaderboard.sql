SELECT
    t.run_date,
    row_number() OVER (
        PARTITION BY t.run_date ORDER BY max(play_count) DESC NULLS LAST, t.artist_name NULLS LAST
    )::INT AS artist_rank,
    t.artist_name, count(*) AS track_count, max(play_count) AS total_plays,
    primary_genre, listener_count
FROM track_daily_snapshots AS t
LEFT JOIN stg_artists USING (artist_name_key)
GROUP BY t.run_date, t.artist_name, primary_genre, listener_count
QUALIFY artist_rank <= 100
