"""Build master tables and a property graph from earnings conference call data."""

__version__ = "0.2.0"
