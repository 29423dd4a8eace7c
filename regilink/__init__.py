"""Linkage, publication and search of business, association and address registries on Spark."""

__version__ = "0.1.0"
