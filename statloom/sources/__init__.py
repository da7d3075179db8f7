"""Readers for tables, raw exports and CSV files, and storage for result tables."""
