SELECT * FROM artist_history
