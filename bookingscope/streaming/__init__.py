"""Structured Streaming jobs: landing, enrichment and live report tables.

Sources are streams of stored tables' rows; every job keeps a checkpoint,
so a stop at any point followed by a restart on the same checkpoint
neither repeats nor loses input.  There is no watermark: late objects are
processed like any other.
"""
