"""Readers and writers: files, catalog tables, keyed tables and relational databases."""
