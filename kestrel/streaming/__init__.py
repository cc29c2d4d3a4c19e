"""Structured Streaming versions of the access-log and exposure reports."""
