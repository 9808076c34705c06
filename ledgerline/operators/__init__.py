"""Reusable DataFrame operators: versioning, ranking, sketches, sampling, checks."""
