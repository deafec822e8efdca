"""Stock accounting and planning on the replicated tables."""
