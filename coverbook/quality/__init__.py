"""Data quality: declarative checks on warehouse models and reports on source data issues."""
