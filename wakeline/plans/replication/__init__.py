"""Table replication and replica recovery."""
