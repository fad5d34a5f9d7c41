"""Data-quality reports on the raw feeds, the cleaning steps and the clean tables."""
