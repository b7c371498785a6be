"""Declared source schemas and schema validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, raise_error, when

from callweave.errors import SchemaError
from callweave.functions.numbers import parse_exact_id

SCHEMAS = {
    "transcript_detail": {
        "transcriptid": "bigint",
        "keydevid": "bigint",
        "companyid": "bigint",
        "companyname": "string",
        "headline": "string",
        "mostimportantdateutc": "date",
        "mostimportanttimeutc": "string",
    },
    "company_symbol": {
        "relatedcompanyid": "bigint",
        "symbolvalue": "string",
        "activeflag": "int",
    },
    "company_profile": {
        "companyid": "bigint",
        "city": "string",
        "companystatustypeid": "int",
        "countryid": "bigint",
    },
    "country_geo": {"countryid": "bigint", "country": "string"},
    "company_industry": {"companyid": "bigint", "subtypeid": "bigint"},
    "industry_sic": {
        "subtypeid": "bigint",
        "siccode": "string",
        "sicdescription": "string",
    },
    "transcript": {"transcriptid": "bigint", "created_utc": "timestamp"},
    "transcript_component": {
        "transcriptcomponentid": "bigint",
        "transcriptid": "bigint",
        "componentorder": "int",
        "transcriptpersonid": "bigint",
        "componenttext": "string",
    },
    "component_person": {
        "transcriptcomponentid": "bigint",
        "transcriptpersonname": "string",
        "speakertypename": "string",
    },
    "failed_company_log": {"line_no": "bigint", "attempt": "int", "line": "string"},
    "call_feed": {
        "row_no": "bigint",
        "companyid": "double",
        "keydevid": "string",
        "title": "string",
        "datetime_utc": "string",
    },
    "statement_feed": {"line_no": "bigint", "line": "string"},
}

# Required only by jobs that use publication times.
OPTIONAL_COLUMNS = ("created_utc",)

MASTER_SOURCES = (
    "transcript_detail",
    "company_symbol",
    "company_profile",
    "country_geo",
    "company_industry",
    "industry_sic",
)
TRANSCRIPT_SOURCES = ("transcript", "transcript_component", "component_person")
UPSTREAM_SOURCES = MASTER_SOURCES + TRANSCRIPT_SOURCES

# Values of component_person.speakertypename that the jobs treat specially.
OPERATOR = "Operator"
EXECUTIVES = "Executives"
ANALYSTS = "Analysts"

_INTEGER_TYPES = ("bigint", "int")
# Types that can be losslessly upcast to each declared type.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float", "int", "smallint", "tinyint"),
}


def conform_to_schema(
    df: DataFrame, table: str, *, complete: bool = False, also: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the declared columns of ``table``; raise ``SchemaError`` listing any missing or mistyped.

    Optional columns may be missing unless ``complete`` is set. Ids, positions and flags may have wider numeric
    types; the job then fails on any value that cannot be cast losslessly. Columns in ``also`` pass through as is.
    """
    actual_types = get_column_types(df)
    columns, errors = [], []
    for name, declared_type in SCHEMAS[table].items():
        if name not in actual_types:
            if complete or name not in OPTIONAL_COLUMNS:
                errors.append(f"column {name} is missing")
        elif actual_types[name] in (
            declared_type,
            *_NARROWER_TYPES.get(declared_type, ()),
        ):
            columns.append(expr(f"CAST({name} AS {declared_type}) AS {name}"))
        elif declared_type in _INTEGER_TYPES and is_wider_numeric_type(
            actual_types[name], declared_type
        ):
            cast_error = when(
                isnotnull(name),
                raise_error(f"{table}: {name} holds a value that is no id"),
            )
            columns.append(
                coalesce(
                    _cast_losslessly(name, actual_types[name], declared_type),
                    cast_error,
                ).alias(name)
            )
        else:
            errors.append(f"column {name} is {actual_types[name]}, not {declared_type}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.select(*columns, *also)


def build_id_casts(df: DataFrame, table: str) -> dict[str, Column]:
    """Return a cast for each string or wider numeric id, position or flag; invalid values become null."""
    actual_types = get_column_types(df)
    declared_types = SCHEMAS[table]
    integer_columns = (
        name
        for name in declared_types
        if declared_types[name] in _INTEGER_TYPES and name in actual_types
    )
    columns_to_cast = (
        name
        for name in integer_columns
        if actual_types[name] == "string"
        or is_wider_numeric_type(actual_types[name], declared_types[name])
    )
    return {
        name: _cast_losslessly(name, actual_types[name], declared_types[name])
        for name in columns_to_cast
    }


def get_column_types(df: DataFrame) -> dict[str, str]:
    """Return a mapping of lowercase column names to data types."""
    return {name.lower(): data_type for name, data_type in df.dtypes}


def is_wider_numeric_type(data_type: str, declared_type: str | None) -> bool:
    """Return whether a type can hold ``declared_type`` integers as well as fractional or larger values."""
    return data_type != declared_type and data_type.startswith(
        ("double", "decimal", "bigint")
    )


def _cast_losslessly(name: str, data_type: str, declared_type: str) -> Column:
    return parse_exact_id(col(name), data_type).try_cast(declared_type)
