"""Producing, merging, compacting and archiving change feeds."""
