"""Transformations from source tables to companies, calls, statements and a graph.

This package only transforms DataFrames; ``callweave.loaders`` persists the results.
"""
