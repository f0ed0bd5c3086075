WITH observed AS (SELECT * FROM track_daily_snapshots WHERE source = 'lastfm' AND play_count > 0),
gains AS (
    SELECT
        later.run_date, later.track_id, later.track_name, later.play_count,
        earlier.run_date AS previous_date,
        later.play_count - earlier.play_count AS plays_gained,
        plays_gained / (later.run_date - earlier.run_date) AS plays_per_day
    FROM observed AS later
    ASOF JOIN observed AS earlier
        ON later.track_id = earlier.track_id AND later.run_date > earlier.run_date
)
SELECT
    run_date,
    row_number() OVER (PARTITION BY run_date ORDER BY plays_per_day DESC, track_id)::INT AS trend_rank,
    * EXCLUDE (run_date)
FROM gains
QUALIFY trend_rank <= 20 AND plays_gained > 0
