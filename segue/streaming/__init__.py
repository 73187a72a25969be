"""Structured Streaming jobs that update tables incrementally.

Each function starts and returns a `StreamingJob`. Its tables and checkpoints share one output
directory, and every write is labelled with its micro-batch, so restarting in the same directory
preserves exactly-once semantics. Late data is always accepted, so there are no watermarks.
"""
