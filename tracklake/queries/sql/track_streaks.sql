WITH islands AS (
    SELECT *, load_number - row_number() OVER (PARTITION BY track_id ORDER BY run_date) AS island
    FROM track_attendance
),
runs AS (
    SELECT track_id, min(run_date) AS first_day, max(run_date) AS last_day, count(*) AS length
    FROM islands
    GROUP BY track_id, island
)
SELECT
    track_id,
    min(first_day) AS first_seen,
    max(last_day) AS last_seen,
    sum(length)::BIGINT AS days_seen,
    count(*) AS streaks,
    max(length) AS longest_streak,
    first(first_day ORDER BY length DESC, first_day) AS longest_from,
    max(if(last_day = (SELECT max(run_date) FROM track_attendance), length, 0)) AS current_streak
FROM runs
GROUP BY track_id
