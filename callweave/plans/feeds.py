"""Parsing of input feeds: loosely typed call extracts and statements in JSON Lines format.

Parsing is row-wise, so it is shared by batch and streaming loads.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
)

from callweave.functions.conditions import first_matching_condition
from callweave.functions.numbers import (
    id_from_double,
    id_from_text,
    integer_from_json,
    truncated,
)
from callweave.functions.times import calendar_period, parse_instant
from callweave.plans.calls import flag_known_companies
from callweave.plans.statements import (
    COMPONENT_ID_COLUMN,
    PERSON_ID_COLUMN,
    POSITION_COLUMN,
    SPEAKER_ATTRIBUTE_COLUMNS,
)
from callweave.sources.schemas import conform_to_schema

_INTEGER_FIELDS = {
    "companyid": "bigint",
    "keydevid": "bigint",
    "transcriptid": "bigint",
    POSITION_COLUMN: "int",
    COMPONENT_ID_COLUMN: "bigint",
    PERSON_ID_COLUMN: "bigint",
}
_TEXT_FIELDS = [*SPEAKER_ATTRIBUTE_COLUMNS, "componenttext"]

# Randomized so that it cannot collide with a field name in the input.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"
# Captures everything up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_calls(feed: DataFrame) -> DataFrame:
    """Parse a call extract and record each row's first validation error, if any, in ``problem``.

    The raw input values are preserved in the ``delivered`` struct.
    """
    parsed = conform_to_schema(feed, "call_feed").select(
        "row_no",
        id_from_double(col("companyid")).alias("companyid"),
        id_from_text(col("keydevid")).alias("keydevid"),
        "title",
        parse_instant(col("datetime_utc")).alias("datetime_utc"),
        struct("companyid", "keydevid", "title", "datetime_utc").alias("delivered"),
    )
    validation_error = first_matching_condition(
        bad_company=col("companyid").isNull(),
        bad_call_id=col("keydevid").isNull(),
        null_title=col("title").isNull(),
        bad_time=col("datetime_utc").isNull()
        & col("delivered.datetime_utc").isNotNull(),
    )
    return parsed.withColumns(
        {**calendar_period(col("datetime_utc")), "problem": validation_error}
    )


def validate_calls(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Parse a call extract and add a rejection ``reason``, which is null for valid rows."""
    reason = coalesce("problem", when(~col("known"), "unknown_company"))
    flagged = flag_known_companies(parse_calls(feed), companies, "row_no")
    return flagged.withColumn("reason", reason).drop("known", "problem")


def parse_statements(feed: DataFrame) -> DataFrame:
    """Parse each input line into a typed statement.

    A line is ``valid`` if it is exactly one JSON object with a valid component id. Invalid lines
    have null fields, and their raw text is preserved in ``rejected_line``.
    """
    records = conform_to_schema(feed, "statement_feed").withColumn(
        "envelope", _parse_json_envelope(col("line"))
    )
    values = col("envelope")[_SENTINEL_FIELD]
    is_well_formed = (
        col("envelope.malformed").isNull()
        & (size(values) == 2)
        & get(values, 1)[_SENTINEL_FIELD]
    )
    records = records.withColumn("record", when(is_well_formed, get(values, 0)))
    parsed = records.select(
        "line_no",
        "line",
        *(
            _parse_integer_field(name, data_type).alias(name)
            for name, data_type in _INTEGER_FIELDS.items()
        ),
        *(col("record")[name].alias(name) for name in _TEXT_FIELDS),
    )
    is_valid = col(COMPONENT_ID_COLUMN).isNotNull()
    return parsed.select(
        "line_no",
        is_valid.alias("valid"),
        *(
            when(is_valid, col(name)).alias(name)
            for name in (*_INTEGER_FIELDS, *_TEXT_FIELDS)
        ),
        when(~is_valid, col("line")).alias("rejected_line"),
    )


def _parse_json_envelope(line: Column) -> Column:
    # from_json ignores anything after the first value, so wrap the line in an array with a trailing
    # sentinel, which is the second element only if the line is exactly one value. Integer fields
    # are read as variants, which preserve whether a value was quoted and keep plain decimals exact.
    fields = [f"{name}: variant" for name in _INTEGER_FIELDS]
    fields += [f"{name}: string" for name in _TEXT_FIELDS]
    schema = f"{_SENTINEL_FIELD} array<struct<{', '.join(fields)}, {_SENTINEL_FIELD}: boolean>>, malformed string"
    wrapped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['), line, lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    )
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _parse_integer_field(name: str, data_type: str) -> Column:
    value = col("record")[name]
    # Variants store numbers with an exponent or too many digits as doubles. Reparse these rare values
    # as strings to avoid losing precision.
    raw_text = from_json(
        regexp_replace("line", _NEXT_NUMBER_PATTERN, '$1"$2"'), f"{name} string"
    )[name]
    reparsed = when(
        schema_of_variant(value) == "DOUBLE", truncated(raw_text, data_type)
    )
    return reparsed.otherwise(integer_from_json(to_json(value), data_type))
