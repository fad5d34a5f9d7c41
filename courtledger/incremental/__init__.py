"""Batch jobs that update stored tables incrementally instead of running a full refresh."""
