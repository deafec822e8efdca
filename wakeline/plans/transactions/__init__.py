"""Consistency across tables whose streams advance independently."""
