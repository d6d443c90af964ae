"""Data sources for message logs and stored tables."""
