"""Structured Streaming jobs that keep filters up to date and check incoming lookups against them.

Each ``start`` function takes a streaming DataFrame and a ``StreamSchedule``, and returns the
running query. A job restarted with the same paths resumes without losing or duplicating input.
"""
