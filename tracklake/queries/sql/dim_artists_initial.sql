SELECT * EXCLUDE (recency) FROM artist_snapshots WHERE recency = 1
