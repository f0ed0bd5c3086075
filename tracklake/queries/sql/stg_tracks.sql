SELECT * EXCLUDE (credits, recency, day_recency) FROM track_candidates WHERE recency = 1
