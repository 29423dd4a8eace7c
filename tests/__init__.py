"""Tests for regilink. All names, numbers and addresses are synthetic."""
