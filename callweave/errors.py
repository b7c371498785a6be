"""Exceptions that fail a job before it writes invalid data."""


class SchemaError(ValueError):
    """An input column is missing or has a type that cannot be read safely."""


class InvalidRowsError(ValueError):
    """A job in strict mode found invalid rows that would otherwise have been quarantined."""


class ConstraintError(ValueError):
    """A key is duplicated, or an edge references a node that does not exist."""


class NotLoadedError(LookupError):
    """The warehouse is missing a table required by an analysis."""
