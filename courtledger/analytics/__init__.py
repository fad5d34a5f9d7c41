"""Player and team statistics computed from the clean tables."""
