"""Geocoding of establishments using the address registry."""
