"""Analyses of the graph and its speaker and company networks."""
