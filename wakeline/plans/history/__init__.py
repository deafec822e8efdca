"""Table history and point-in-time reconstruction."""
