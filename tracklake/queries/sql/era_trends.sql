SELECT dimension_value, track_count, COLUMNS('^avg_') FROM mart_audio_trends WHERE agg_type = 'era_trends'
