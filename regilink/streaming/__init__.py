"""Structured Streaming jobs over deliveries, the change feed and the request logs."""
