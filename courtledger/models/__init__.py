"""Ratings, forecasts and other models fitted on the clean tables."""
