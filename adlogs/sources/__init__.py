"""Data sources and storage: inputs, CSV exports and published tables."""
