SELECT * EXCLUDE (agg_type, avg_tempo_bpm, avg_mood_score, era_bucket, tempo_category)
FROM mart_audio_trends
WHERE agg_type = 'top_artists'
