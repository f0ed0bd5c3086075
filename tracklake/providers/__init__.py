"""Normalise captured provider responses into common track, artist and audio-feature records."""
