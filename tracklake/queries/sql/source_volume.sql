SELECT dimension_value, track_count, total_plays, avg_popularity
FROM mart_audio_trends
WHERE agg_type = 'pipeline_health'
