WITH shared_days AS (
    SELECT artist_name_key, source, run_date, list(DISTINCT artist_id_raw) AS ids
    FROM artist_candidates
    WHERE length(artist_id_raw) > 0
    GROUP BY ALL
    HAVING min(artist_id_raw) < max(artist_id_raw)
)
SELECT
    artist_name_key, source,
    max(len(ids)) AS most_ids,
    count(*) AS days_shared,
    max(run_date) AS last_run_date
FROM shared_days
GROUP BY ALL
