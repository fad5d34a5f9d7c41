"""Scaling tests: jobs must shuffle, sort and write little data relative to their input size."""
