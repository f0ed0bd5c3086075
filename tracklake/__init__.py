"""A music-catalogue warehouse on Spark: provider extraction, daily loads, marts and analytics."""

__version__ = "0.1.0"
