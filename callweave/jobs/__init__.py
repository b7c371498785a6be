"""Entry points that build and maintain a warehouse.

Every job takes the session, the source location and, optionally, the warehouse folder; without
one it works in scratch space. A job builds what it depends on only if that is not stored yet, and
returns a DataFrame that shows what it did.
"""
