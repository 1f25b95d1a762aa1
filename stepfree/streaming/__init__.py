"""Structured Streaming jobs that update tables incrementally and resume from checkpoints.

Each ``start_*`` function takes a streaming DataFrame and a target folder for its tables and
checkpoint. The query processes all available input and stops, unless a trigger ``interval`` is set.
"""
