"""Courtledger: validated tables and season statistics from messy basketball feeds, on PySpark."""

__version__ = "0.1.0"
