"""Readers and writers: stored tables, API responses, stop lists, CSV export."""
