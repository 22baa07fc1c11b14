"""Structured Streaming jobs over folders of Parquet files.

Each job stores its checkpoint alongside its tables and writes micro-batches idempotently by batch ID, so it can
be stopped and restarted at any point without losing or duplicating rows.
"""
