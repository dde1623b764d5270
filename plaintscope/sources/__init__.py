"""Readers and writers: zipped exports, CSV and JSON reports, and stored tables."""
