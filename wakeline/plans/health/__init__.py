"""Monitoring of change logs and their consumers."""
