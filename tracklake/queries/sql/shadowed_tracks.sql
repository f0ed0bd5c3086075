SELECT
    track_id,
    staged.run_date AS staged_date,
    staged.play_count AS staged_plays,
    hidden.run_date AS hidden_date,
    hidden.play_count AS hidden_plays
FROM stg_tracks AS staged
JOIN track_daily_snapshots AS hidden USING (track_id)
WHERE hidden.run_date > staged.run_date
QUALIFY hidden.run_date = max(hidden.run_date) OVER (PARTITION BY track_id)
