"""Scans and sinks: the project's tables, delimited text, CSV, and synthetic tables."""
