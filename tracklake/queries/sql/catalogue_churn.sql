WITH gaps AS (
    SELECT run_date, load_number - lag(load_number) OVER (PARTITION BY track_id ORDER BY run_date) AS gap
    FROM track_attendance
),
loads AS (
    SELECT
        run_date,
        count(*) AS tracks,
        count(*) FILTER (gap IS NULL) AS new_tracks,
        count(*) FILTER (gap = 1) AS stayed,
        count(*) FILTER (gap > 1) AS returned
    FROM gaps
    GROUP BY run_date
)
SELECT *, lag(tracks, 1, 0) OVER (ORDER BY run_date) - stayed AS dropped FROM loads
