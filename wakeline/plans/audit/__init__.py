"""Source-to-replica reconciliation and constraint checks."""
