SELECT * EXCLUDE (recency, day_recency) FROM feature_candidates WHERE recency = 1
