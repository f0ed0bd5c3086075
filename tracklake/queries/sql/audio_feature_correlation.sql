WITH readings AS (
    SELECT track_id, measure, x FROM measured_values JOIN stg_tracks USING (track_id)
    UNION
    SELECT track_id, 'popularity_score', popularity_score FROM measured_values JOIN stg_tracks USING (track_id)
),
measures AS (
    SELECT unnest([
        'danceability', 'energy', 'loudness_db', 'speechiness', 'acousticness', 'instrumentalness',
        'liveness', 'valence', 'tempo_bpm', 'popularity_score'
    ]) AS name
)
SELECT
    one.name AS measure_a, other.name AS measure_b,
    count(a.x + b.x) AS track_count,
    nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM measures AS one
JOIN measures AS other ON one.name < other.name
LEFT JOIN readings AS a ON a.measure = one.name
LEFT JOIN readings AS b ON b.measure = other.name AND b.track_id = a.track_id
GROUP BY ALL
