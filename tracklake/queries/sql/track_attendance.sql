-- Each track's days with their numbers among the load days.
SELECT track_id, run_date, dense_rank() OVER (ORDER BY run_date) AS load_number
FROM track_daily_snapshots
