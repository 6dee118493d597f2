"""Structured Streaming jobs.

Each job stores its tables and checkpoint in one output directory and resumes when restarted with that directory.
Running aggregates are stored in tables rather than Spark's state store: arbitrarily late rows are accepted, so a
watermark could never evict their state.
"""
