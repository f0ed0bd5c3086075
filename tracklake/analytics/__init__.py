"""Analytics built on the data models: trends, matching, artist networks and machine learning."""
