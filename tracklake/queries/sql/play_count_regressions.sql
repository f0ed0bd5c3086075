WITH observed AS (SELECT * FROM track_daily_snapshots WHERE source = 'lastfm' AND play_count > 0)
SELECT
    track_id, later.run_date, later.play_count,
    earlier.run_date AS peak_date,
    earlier.play_count - later.play_count AS shortfall
FROM observed AS later
JOIN observed AS earlier USING (track_id)
WHERE earlier.run_date < later.run_date AND shortfall > 0
QUALIFY row_number() OVER (
    PARTITION BY track_id, later.run_date ORDER BY shortfall DESC, peak_date DESC
) = 1
