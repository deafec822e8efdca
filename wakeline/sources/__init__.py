"""Data sources for messages and tables."""
