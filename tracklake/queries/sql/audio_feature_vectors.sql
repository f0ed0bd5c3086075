WITH scores AS (
    SELECT
        track_id, 'z_' || measure AS name,
        if(min(x) OVER alike = max(x) OVER alike, 0, (x - avg(x) OVER alike) / stddev_pop(x) OVER alike) AS z
    FROM measured_values
    WINDOW alike AS (PARTITION BY measure)
)
PIVOT scores
ON name IN (
    'z_danceability', 'z_energy', 'z_loudness_db', 'z_speechiness', 'z_acousticness',
    'z_instrumentalness', 'z_liveness', 'z_valence', 'z_tempo_bpm'
)
USING first(z)
