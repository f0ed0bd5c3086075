"""Readers and writers for input tables, the landing zone and warehouse tables."""
