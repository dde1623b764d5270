"""Structured Streaming jobs that process Parquet files as they arrive in a directory.

No job uses a watermark, so late data is never dropped. Each can be stopped at any point and
restarted from the same checkpoint without losing or duplicating rows.
"""
