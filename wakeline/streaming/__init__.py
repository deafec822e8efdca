"""Checkpointed Structured Streaming jobs.

These jobs do not use event-time watermarks, since changes must be processed however late they are.
"""
