-- Each artist's winning record of each day as an open version.
SELECT
    md5(concat(artist_name_key, '|', genres_str, '|', listener_count, '|', follower_count))
        AS artist_surrogate_key,
    md5(artist_name_key) AS artist_natural_key,
    * EXCLUDE (genres, ingested_at, run_date, loaded_at, ordinal),
    run_date AS valid_from,
    NULL::DATE AS valid_to,
    true AS is_current
FROM artist_candidates
QUALIFY recency = min(recency) OVER (PARTITION BY artist_name_key, run_date)
