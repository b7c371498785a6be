"""Edge case tests for column expressions. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from callweave.functions.numbers import id_from_double, id_from_line, id_from_text
from callweave.functions.times import make_utc_timestamp, parse_instant, utc_date
from tests.support import make_df, collect_sorted_rows


def evaluate(spark, column_fn, data_type, values):
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", column_fn(col("value")))
        )
    ]


def check(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, data_type, cases))) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_id_from_line(spark):
    valid_cases = {
        "12": 12,
        "\t007\r\n": 7,
        "0" * 30 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "-5",
        "+5",
        "1.0",
        "1 2",
        "١٢",
        "\u00a012",
        "12\u2028",
        str(2**63),
    ]
    check(spark, id_from_line, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_id_from_text(spark):
    valid_cases = {"12": 12, " -12.00 ": -12, "9007199254740993.0": 9007199254740993}
    invalid_inputs = [None, "", "12.", "12.7", "1e3", "+1", "\t12", "12\n", str(2**63)]
    check(spark, id_from_text, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_id_from_double(spark):
    valid_cases = {12.0: 12, -0.0: 0, -(2.0**63): -(2**63)}
    invalid_inputs = [None, 12.5, float("nan"), float("inf"), float("-inf"), 2.0**63]
    check(
        spark,
        id_from_double,
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
        "double",
    )


def test_parse_instant(spark):
    valid_cases = {"2020-02-29T23:59:59Z": datetime(2020, 2, 29, 23, 59, 59)}
    invalid_inputs = [
        None,
        "",
        "2021-02-29T10:00:00Z",
        "2020-01-01T24:00:00Z",
        "2020-01-01T23:59:60Z",
        "2020-01-01 10:00:00Z",
        "2020-01-01T10:00:00",
        "2020-01-01T10:00:00Z\n",
    ]
    check(spark, parse_instant, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_make_utc_timestamp_in_session_timezone_dst_gap(spark):
    cases = {
        "02:30:00": datetime(2020, 9, 27, 2, 30),
        "2:30:00": None,
        "tba": None,
        None: None,
    }
    check(spark, lambda time: make_utc_timestamp(lit(date(2020, 9, 27)), time), cases)


def test_utc_date(spark):
    cases = {
        "2020-03-31T23:30:00Z": date(2020, 3, 31),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    check(spark, lambda text: utc_date(parse_instant(text)), cases)
