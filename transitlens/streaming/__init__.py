"""Structured Streaming jobs over polls and responses landing as files."""
