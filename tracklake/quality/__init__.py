"""Declarative data quality rules for the models, and audits of the raw tables."""
