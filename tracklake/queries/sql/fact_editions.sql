-- The current fact (edition null) and the fact as it was known on each past day (edition = day).
WITH daily_features AS (
    SELECT * EXCLUDE (recency, day_recency) FROM feature_candidates WHERE day_recency = 1
),
joined AS (
    SELECT NULL::DATE AS edition, t, f, a
    FROM stg_tracks AS t
    LEFT JOIN stg_audio_features AS f ON f.track_id = t.track_id
    LEFT JOIN dim_artists_initial AS a ON a.artist_name_key = t.artist_name_key
    UNION ALL
    SELECT t.run_date, t, f, a
    FROM track_daily_snapshots AS t
    ASOF LEFT JOIN daily_features AS f ON f.track_id = t.track_id AND t.run_date >= f.run_date
    ASOF LEFT JOIN artist_history AS a
        ON a.artist_name_key = t.artist_name_key AND t.run_date >= a.valid_from
)
SELECT
    edition,
    t.track_id, t.artist_id, t.album_id, a.artist_surrogate_key, t.track_name, t.artist_name,
    t.album_name, t.album_type, t.release_date, year(t.release_date)::INTEGER AS release_year,
    t.duration_ms, t.duration_minutes, t.is_explicit, t.play_count, t.popularity_score,
    t.popularity_normalised, t.preview_url, a.genres_str, a.primary_genre,
    a.listener_count AS artist_listener_count, a.follower_count,
    f.danceability, f.energy, f.loudness_db, f.speechiness, f.acousticness, f.instrumentalness,
    f.liveness, f.valence, f.tempo_bpm, f.musical_key, f.musical_mode, f.key_mode_label,
    f.time_signature,
    round((f.energy::DECIMAL(24, 9) + f.valence::DECIMAL(24, 9)) * 0.5, 3)::DOUBLE AS mood_score,
    CASE
        WHEN release_year < 1990 THEN 'Classic (pre-1990)'
        WHEN release_year < 2000 THEN '90s'
        WHEN release_year < 2010 THEN '2000s'
        WHEN release_year < 2020 THEN '2010s'
        WHEN release_year >= 2020 THEN 'Recent (2020+)'
        ELSE 'Unknown Era'
    END AS era_bucket,
    CASE
        WHEN f.tempo_bpm < 70 THEN 'Slow'
        WHEN f.tempo_bpm < 120 THEN 'Moderate'
        WHEN f.tempo_bpm < 160 THEN 'Fast'
        WHEN f.tempo_bpm >= 160 THEN 'Very Fast'
        ELSE 'No Data'
    END AS tempo_category,
    t.source, t.ingested_at, t.run_date
FROM joined
