"""Column helpers for labelling and counting rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when


def first_matching_condition(**conditions: Column) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
