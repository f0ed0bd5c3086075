SELECT
    run_date, track_id, t.track_name,
    f.recency IS NOT NULL AS has_features,
    f.energy, f.valence, f.tempo_bpm,
    if(has_features, t.mood_score, NULL) AS mood_score,
    if(has_features, t.tempo_category, 'No Data') AS tempo_category
FROM fact_editions AS t
LEFT JOIN (SELECT * FROM feature_candidates WHERE day_recency = 1) AS f USING (run_date, track_id)
WHERE edition IS NOT NULL
