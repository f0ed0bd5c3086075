SELECT
    t.run_date, t.track_id, t.artist_name_key, t.play_count,
    a.artist_surrogate_key, a.valid_from, a.primary_genre, a.listener_count, a.follower_count
FROM track_daily_snapshots AS t
ASOF LEFT JOIN artist_history AS a
    ON t.artist_name_key = a.artist_name_key AND t.run_date >= a.valid_from
