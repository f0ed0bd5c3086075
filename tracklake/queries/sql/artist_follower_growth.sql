WITH weeks AS (
    SELECT
        artist_name_key, source,
        date_trunc('week', run_date)::DATE AS week_start,
        first(follower_count ORDER BY run_date DESC, loaded_at DESC, ordinal) AS followers
    FROM artist_candidates
    WHERE follower_count > 0
    GROUP BY ALL
)
SELECT
    later.*,
    earlier.followers AS previous_followers,
    later.followers - earlier.followers AS follower_change,
    follower_change / earlier.followers AS growth_rate
FROM weeks AS later
LEFT JOIN weeks AS earlier
    ON earlier.artist_name_key = later.artist_name_key
    AND earlier.source IS NOT DISTINCT FROM later.source
    AND earlier.week_start = later.week_start - 7
