"""Structured Streaming jobs.

Functions that take a streaming DataFrame return a writer; set its checkpoint location and
trigger, then start it. `barcast.streaming.jobs` runs them on replays of the stored tables.
"""
