"""The warehouse models: staging views, artist dimension, track fact and trends mart."""
