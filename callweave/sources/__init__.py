"""Schemas and readers for the source tables."""
