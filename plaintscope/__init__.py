"""Complaint analytics on Spark: ingest, reports, emerging risks and a relief model."""

__version__ = "0.1.0"
