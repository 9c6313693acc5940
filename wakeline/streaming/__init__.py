"""Structured Streaming queries that resume after a restart without losing or duplicating rows."""
