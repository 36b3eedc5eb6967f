"""Structured Streaming jobs and their sinks.

The analyses are the same DataFrame functions the batch jobs use; this package
adds sources, triggers, checkpoints and sinks around them.
"""
