"""Structured Streaming jobs.

Each job is a function that returns a `DataStreamWriter` with its checkpoint location set. The
caller sets a trigger and starts it, or passes it to a `Replay` to run it over stored tables.
"""
