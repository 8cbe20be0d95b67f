"""Data mart storage and write operations."""
