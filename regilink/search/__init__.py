"""Batch full-text search over establishment names and postal codes."""
