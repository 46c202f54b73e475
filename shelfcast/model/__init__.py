"""Demand model training, tuning, scoring and persistence."""
