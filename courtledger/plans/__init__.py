"""Batch jobs that transform raw feeds into the six published tables."""
