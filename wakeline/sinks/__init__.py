"""Sinks for replicas, derived tables and dead letters."""
