"""Parsing of inconsistently formatted ids into integers.

String ids are never cast through a double, so ids above 2^53 keep full precision. Values that
cannot be parsed or that overflow the target type become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    floor,
    length,
    lit,
    ltrim,
    regexp_extract,
    rint,
    rpad,
    transform,
    when,
    zeroifnull,
)

_BIGINT_LIMIT = float(2**63)
_EXACT_DOUBLE_LIMIT = float(2**53)
_TOO_MANY_DIGITS = 20
_SCIENTIFIC_NOTATION_PATTERN = r"\A(-?)([0-9]+)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"


def id_from_line(line: Column) -> Column:
    """Parse an id from a line containing only digits and optional surrounding whitespace."""
    return regexp_extract(line, r"\A\s*([0-9]+)\s*\z", 1).try_cast("bigint")


def id_from_text(text: Column) -> Column:
    """Parse a spreadsheet-style integer: ``12``, ``12.00`` or padded with spaces."""
    return regexp_extract(text, r"\A *(-?[0-9]+)(?:\.0+)? *\z", 1).try_cast("bigint")


def id_from_double(value: Column) -> Column:
    """Cast a double to bigint; NaN, infinite, fractional and out-of-range values become null."""
    is_valid_id = (
        (value == rint(value)) & (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT)
    )
    return when(is_valid_id, value.try_cast("bigint"))


def integer_from_json(token: Column, data_type: str) -> Column:
    """Parse a plain decimal from a quoted or unquoted JSON token, truncating toward zero."""
    return regexp_extract(token, r'\A"?(-?[0-9]+)(?:\.[0-9]+)?"?\z', 1).try_cast(
        data_type
    )


def truncated(number: Column, data_type: str) -> Column:
    """Truncate a numeric string toward zero, supporting any exponent and any number of digits."""

    def truncate(text: Column) -> Column:
        sign, integer_part, fraction, exponent = (
            regexp_extract(text, _SCIENTIFIC_NOTATION_PATTERN, group)
            for group in range(1, 5)
        )
        digits = ltrim(concat(integer_part, fraction), lit("0"))
        integer_length = (
            length(digits) - length(fraction) + zeroifnull(exponent.try_cast("double"))
        )
        integer_text = when(
            integer_length < _TOO_MANY_DIGITS,
            concat(sign, rpad(digits, integer_length.cast("int"), "0")),
        )
        return (
            when(integer_part == "", None)
            .when((integer_length <= 0) | (digits == ""), "0")
            .otherwise(integer_text)
        )

    # Bind the input to a lambda variable so it is evaluated once rather than once per reference.
    return transform(array(number), truncate)[0].try_cast(data_type)


def parse_exact_id(value: Column, data_type: str) -> Column:
    """Convert a string, decimal or double id to bigint; null unless it is integral and guaranteed exact."""
    if data_type == "string":
        return id_from_text(value)
    if data_type == "double":
        return when(F.abs(value) < _EXACT_DOUBLE_LIMIT, id_from_double(value))
    return when(value == floor(value), value.try_cast("bigint"))
