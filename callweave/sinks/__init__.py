"""Sinks that publish warehouse data to external systems."""
