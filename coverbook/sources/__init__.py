"""Data sources and sinks: raw tables, CSV files and stored tables."""
