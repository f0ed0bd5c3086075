-- The deezer artist records, with the place that puts them in record order.
SELECT
    run_date, primary_artist_id AS artist_id, primary_artist_name AS artist_name, '' AS genres,
    0::BIGINT AS popularity, 0::BIGINT AS followers, NULL::VARCHAR AS image_url, source, ingested_at,
    arrival AS place
FROM deezer_tracks
JOIN valid_items USING (run_date, track_id)
WHERE provider = 'deezer' AND copy = 1 AND primary_artist_id != ''
QUALIFY row_number() OVER (PARTITION BY run_date, primary_artist_id ORDER BY arrival) = 1
    AND primary_artist_name != ''
