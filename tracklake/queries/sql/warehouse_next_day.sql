-- Only a record of the newest day can differ from the first build, so it always opens a version.
WITH newest AS (SELECT max(run_date) AS day FROM raw_documents),
first_build AS (
    SELECT * EXCLUDE (recency) FROM artist_snapshots WHERE valid_from < (SELECT day FROM newest)
    QUALIFY recency = min(recency) OVER (PARTITION BY artist_name_key)
),
versions AS (
    SELECT * FROM first_build
    UNION ALL
    SELECT * FROM dim_artists_initial ANTI JOIN first_build USING (artist_surrogate_key)
),
chained AS (
    SELECT * REPLACE (
        lead(valid_from) OVER artist AS valid_to, lead(valid_from) OVER artist IS NULL AS is_current
    )
    FROM versions
    WINDOW artist AS (PARTITION BY artist_name_key ORDER BY valid_from)
)
SELECT
    v.*,
    count(t.track_id) AS fact_tracks,
    max(t.play_count) AS peak_plays,
    count(*) FILTER (WHERE t.run_date = (SELECT day FROM newest)) AS day_tracks
FROM chained AS v
LEFT JOIN stg_tracks AS t ON t.artist_name_key = if(v.is_current, v.artist_name_key, NULL)
GROUP BY ALL
