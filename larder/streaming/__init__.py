"""Structured Streaming jobs.

Each job returns a ``DataStreamWriter``; the caller sets the trigger and starts it. A job stores its
checkpoint and state in ``state_dir`` and resumes from there. Spark may replay the last micro-batch
after a failure, so every sink here is idempotent.
"""
