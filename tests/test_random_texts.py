"""Fuzz the text parsers with random sequences of the tokens they handle. All inputs are synthetic."""

import csv
import io
import random

import pytest

from reelmill.plans.registry import discover_queries
from reelmill.plans.statements import get_statement
from tests.odd_tables import (
    NBSP,
    make_catalog_fields,
    add_row_numbers,
    page,
    write_tables,
)
from tests.support import assert_matches_sql

WHITESPACE_TOKENS = [" ", " ", NBSP, "\N{THIN SPACE}", "\n", "\r", "\N{LINE SEPARATOR}"]
MONEY_TOKENS = [
    "$",
    "$",
    "$1",
    "25",
    ",000",
    ".500",
    ".",
    "million",
    " Billion",
    "millon",
    "-",
    "–",
    "[3]",
    "x",
    *WHITESPACE_TOKENS,
]
DATE_TOKENS = [
    "May",
    "May ",
    "June",
    "may",
    "4",
    "04",
    "31",
    "1",
    ", ",
    "1996",
    "0000",
    "-",
    "-02",
    "-12",
    *WHITESPACE_TOKENS,
]
DURATION_TOKENS = [
    "1",
    "95",
    "0",
    "h",
    "hr",
    " hours",
    "m",
    " minutes",
    "M",
    ".",
    *WHITESPACE_TOKENS,
]
NAME_TOKENS = ["Ann", "é", "(", ")", "[", "]", "[1]", "7", *WHITESPACE_TOKENS]
NUMBER_TOKENS = ["1", "0", "42", "-", "+", ".", "e", "E", " ", "NA", ""]
CSV_TOKENS = ["a", "é", ",", '"', "\n", "\r", "\\", " ", "#", "NA", "\t", "'", "\0"]


def generate_random_text(
    rng: random.Random, tokens: list[str], max_tokens: int = 9
) -> str:
    return "".join(rng.choices(tokens, k=rng.randrange(max_tokens + 1)))


@pytest.fixture(scope="module")
def random_dir(tmp_path_factory) -> str:
    rng = random.Random(11)
    tokens = {
        "Budget": MONEY_TOKENS,
        "Box office": MONEY_TOKENS,
        "Released": DATE_TOKENS,
        "Length": DURATION_TOKENS,
        "Starring": NAME_TOKENS,
    }
    pages = [
        page(page_no, {key: generate_random_text(rng, tokens[key]) for key in tokens})
        for page_no in range(5000)
    ]
    rows = [
        make_catalog_fields(1, **{column: generate_random_text(rng, NUMBER_TOKENS, 4)})
        for column in ("id", "runtime") * 1000
    ]
    return write_tables(
        tmp_path_factory.mktemp("random"),
        wiki_records=add_row_numbers(pages),
        film_catalog=add_row_numbers(rows),
    )


@pytest.mark.parametrize(
    "name",
    [
        "parse_money_text",
        "parse_release_dates",
        "parse_running_times",
        "pattern_coverage",
        "unmatched_field_texts",
        "film_people_credits",
        "clean_catalog",
    ],
)
def test_parser_matches_reference_sql(spark, random_dir, name):
    assert_matches_sql(
        discover_queries()[name](spark, random_dir).toArrow(),
        get_statement(name),
        random_dir,
    )
