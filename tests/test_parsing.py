"""Test casts and the parsing of money, dates, durations and names from free text. All inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array

from reelmill.functions.casts import (
    cast_lenient,
    cast_strict,
    epoch_to_date,
    epoch_to_timestamp,
    text_to_boolean,
)
from reelmill.functions.dates import parse_date_text
from reelmill.functions.durations import parse_duration
from reelmill.functions.money import collapse_money_range, parse_money
from reelmill.functions.text import (
    extract_groups,
    extract_id,
    fold_name,
    match_pattern,
    simplify_title,
    strip_citations,
    tidy_name,
)
from tests.odd_tables import NBSP
from tests.support import apply_column_function


def check(spark, function, cases: dict, data_type: str = "string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases), data_type)))
        == cases
    )


def test_parse_money(spark):
    cases = {
        "$21.5 million": 21.5e6,
        "$1.5 Billion": 1.5e9,
        "$2 millon": 2e6,
        "$3. million": 3e6,
        f"$4{NBSP}million": 4e6,
        "US$3 million": 3e6,
        "$ 1,234,567": 1234567,
        "$10–12 million": 12e6,
        "$5 million (re-release)": 5e6,
        "$5 million (1990–1995)": None,
        "$5 million\n1990–1995": 5e6,
        "$6 [2] million": None,
        "$1,234.56": 1234,
        "$1.234": 1.234,
        "$1.234.567": None,
        "$1,234 million": None,
        "$1,234,567 million": 1234,
        "$500": None,
        "£3 million": None,
        "$٣ million": None,
        "": None,
        None: None,
    }
    check(spark, parse_money, cases)
    check(
        spark,
        lambda text: parse_money(text, drop_citations=True),
        {"$6 [2] million": 6e6},
    )


def test_parse_money_finds_amount_at_end_of_long_text(spark):
    assert apply_column_function(
        spark, parse_money, ["words " * 20_000 + "$7 million"]
    ) == [7e6]


def test_collapses_ranges_and_strips_citations(spark):
    check(
        spark, collapse_money_range, {"$1 - $2": "$ $2", "$1-a": "$1-a", "1-2": "1-2"}
    )
    check(spark, strip_citations, {f"a[12] {NBSP}b[x]": "ab[x]"})


def test_parse_date_text(spark):
    cases = {
        "July 11, 1990": date(1990, 7, 11),
        f"July{NBSP}11,{NBSP}1990": date(1990, 7, 11),
        "1990-07-11": date(1990, 7, 11),
        "1990/07/11": date(1990, 7, 11),
        "1990907911": date(1990, 7, 11),
        "July 1990": date(1990, 7, 1),
        "11 July 1990": date(1990, 7, 1),
        "1990": date(1990, 1, 1),
        "July 4, 1996": date(1996, 1, 1),
        "1996-07-04": date(1996, 1, 1),
        "july 11, 1990": date(1990, 1, 1),
        "1989 (festival) July 11, 1990": date(1989, 1, 1),
        "0001": date(1, 1, 1),
        "February 31, 1999": None,
        "1999-00-12": None,
        "1999-13-12": None,
        "0000": None,
        "TBA": None,
        None: None,
    }
    check(spark, parse_date_text, cases)


def test_parse_date_text_with_all_days(spark):
    cases = {
        "July 4, 1996": date(1996, 7, 4),
        "1996-07-04": date(1996, 7, 4),
        "July 0, 1996": None,
    }
    check(spark, lambda text: parse_date_text(text, all_days=True), cases)


def test_parse_duration(spark):
    cases = {
        "102 minutes": 102,
        "102min": 102,
        "1 hour 35 minutes": 95,
        "1h 35m": 95,
        "2 hours": 120,
        "1 hour, 30 minutes": 60,
        "1.5 hours": 300,
        "90–95 minutes": 95,
        "102 Minutes": 0,
        "unknown": 0,
        "": 0,
        None: None,
    }
    check(spark, parse_duration, cases)


@pytest.mark.parametrize(
    ("parse", "harmless", "fatal"),
    [
        (
            lambda text: parse_money(text, strict=True),
            ["$500", "$1.234", None],
            "$1.234.567",
        ),
        (
            lambda text: parse_date_text(text, strict=True),
            ["TBA", "1990", None],
            "February 31, 1999",
        ),
        (lambda text: cast_strict(text, "double"), ["1.5", None], "1,5"),
        (lambda text: cast_strict(text, "date"), ["2020-02-29", None], "2021-02-29"),
        (lambda text: cast_strict(text, "bigint", required=True), ["1"], None),
    ],
)
def test_strict_mode_raises_only_on_invalid_values(spark, parse, harmless, fatal):
    assert len(apply_column_function(spark, parse, harmless)) == len(harmless)
    with pytest.raises(SparkRuntimeException) as exc_info:
        apply_column_function(spark, parse, [fatal])
    assert (fatal or "null") in str(exc_info.value)


def test_lenient_casts(spark):
    bigint_cases = {
        " +7 ": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
        "\t1": None,
        "": None,
    }
    check(spark, lambda text: cast_lenient(text, "bigint"), bigint_cases)
    double_cases = {
        ".5": 0.5,
        "5.": 5,
        "1E-2": 0.01,
        "1e999": None,
        "NaN": None,
        "Infinity": None,
        "1d": None,
        ".": None,
    }
    check(spark, lambda text: cast_lenient(text, "double"), double_cases)
    date_cases = {
        " 2020-02-29 ": date(2020, 2, 29),
        "2020-2-9": None,
        "2020": None,
        "0000-01-01": None,
        "2020-01-01T": None,
    }
    check(spark, lambda text: cast_lenient(text, "date"), date_cases)
    check(
        spark,
        text_to_boolean,
        {"True": True, "true": False, "False": False, None: False},
    )


def test_converts_epoch_seconds(spark):
    cases = {
        -1: datetime(1969, 12, 31, 23, 59, 59),
        253_402_300_799: datetime(9999, 12, 31, 23, 59, 59),
        253_402_300_800: None,
        -(2**63): None,
        None: None,
    }
    check(spark, epoch_to_timestamp, cases, "bigint")
    check(
        spark,
        epoch_to_date,
        {
            seconds: timestamp and timestamp.date()
            for seconds, timestamp in cases.items()
        },
        "bigint",
    )


def test_regex_matching_and_extraction(spark):
    check(
        spark,
        extract_id,
        {
            "/title/tt12345678/": "tt1234567",
            "TT1234567": None,
            "tt123": None,
            None: None,
        },
    )
    check(
        spark,
        lambda text: match_pattern(text, r"\d\smin"),
        {f"9{NBSP}MIN": True, "9min": False, None: None},
    )
    group_cases = {"b": [None, "b"], "ab": ["a", "b"], "x": [None, None]}
    check(spark, lambda text: array(*extract_groups(text, "(a?)(b)")), group_cases)


def test_normalizes_names_and_titles(spark):
    check(
        spark,
        tidy_name,
        {
            f" Ann{NBSP} Ash[3] (voice) ": "Ann Ash",
            "Bo (open": "Bo (open",
            "(a) [1]": "",
        },
    )
    check(
        spark,
        simplify_title,
        {"Café 2: Noir! (1999 film)": "café2noir", "(film)": None, None: None},
    )
    check(
        spark,
        fold_name,
        {"SØREN D'Été": "sorendete", "Éva": "eva", "李 安": "李安", "???": "???"},
    )
