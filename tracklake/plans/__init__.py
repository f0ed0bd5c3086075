"""Restartable jobs that chain the transformations and store their results."""
