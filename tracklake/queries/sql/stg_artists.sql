SELECT * EXCLUDE (genres, loaded_at, ordinal, recency) FROM artist_candidates WHERE recency = 1
