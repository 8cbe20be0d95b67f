"""Structured Streaming jobs for incoming workbooks, sheet rows and readings."""
