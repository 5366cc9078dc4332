"""Parsing and pattern coverage checks for the records' money, date and duration strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, when

from reelmill.functions.cells import as_list, join_list, kind_of
from reelmill.functions.dates import parse_date_text
from reelmill.functions.durations import parse_duration_parts, parse_duration
from reelmill.functions.money import (
    GROUPED_AMOUNT_PATTERN,
    WORDED_AMOUNT_PATTERN,
    collapse_money_range,
)
from reelmill.operators.columns import alias_columns, unpivot_cases
from reelmill.operators.filters import is_non_string, unmatched
from reelmill.operators.profiling import pattern_coverage
from reelmill.plans.wiki.cleaning import cell, deduplicate_pages, parse_field
from reelmill.plans.wiki.fields import PARSED_COLUMNS

MONEY_KEYS = ("Budget", "Box office")

# Strict patterns for the simplest formats, alongside their more lenient variants.
MONEY_PATTERNS = {
    "worded_strict": r"\$\d+\.?\d*\s*[mb]illion",
    "grouped_strict": r"\$\d{1,3}(?:,\d{3})+",
    "worded": WORDED_AMOUNT_PATTERN,
    "grouped": GROUPED_AMOUNT_PATTERN,
}
MINUTE_PATTERNS = {"minutes_only": r"^\d*\s*minutes$", "minutes_start": r"^\d*\s*m"}
CANDIDATE_PATTERNS = {
    "Budget": MONEY_PATTERNS,
    "Box office": MONEY_PATTERNS,
    "Running time": MINUTE_PATTERNS,
}


def extract_field_texts(records_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot to one row per record and ``field``, with its string or concatenated list value as ``raw_text``."""
    cases = {key: {"raw_text": join_list(cell(key))} for key in keys}
    return records_df.select("record_no", unpivot_cases("field", cases)).filter(
        col("raw_text").isNotNull()
    )


def _parse_numeric_field(keys: Sequence[str], strict: bool = False) -> Column:
    text = col("raw_text")
    return coalesce(
        *(when(col("field") == key, parse_field(key, text, strict)) for key in keys)
    )


def extract_money_amounts(records_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return each record's budget and box office strings, with the parsed ``amount`` in dollars or null."""
    return extract_field_texts(records_df, MONEY_KEYS).withColumn(
        "amount", _parse_numeric_field(MONEY_KEYS, strict)
    )


def extract_release_dates(records_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return each record's release date string, parsed both with the defaults and with ``all_days`` enabled."""
    text = col("raw_text")
    return extract_field_texts(records_df, ["Release date"]).select(
        "record_no",
        text,
        parse_date_text(text, strict=strict).alias("release_date"),
        parse_date_text(text, all_days=True, strict=strict).alias(
            "release_date_all_days"
        ),
    )


def extract_running_times(records_df: DataFrame) -> DataFrame:
    """Return each record's running time string, with its numeric components and total minutes."""
    text = col("raw_text")
    part_cols = alias_columns(parse_duration_parts(text)._asdict())
    texts_df = extract_field_texts(records_df, ["Running time"])
    return texts_df.select(
        "record_no", text, *part_cols, parse_duration(text).alias("running_time")
    )


def find_non_string_cells(records_df: DataFrame) -> DataFrame:
    """Return the films' free-text cells that are not plain strings, with each list's length and concatenated text."""
    cases = {key: {"cell": cell(key)} for key in PARSED_COLUMNS.values()}
    cells_df = deduplicate_pages(records_df, cases).select(
        "record_no", unpivot_cases("field", cases)
    )
    value = col("cell")
    return cells_df.filter(is_non_string(value)).select(
        "record_no",
        "field",
        kind_of(value).alias("kind"),
        array_size(as_list(value)).alias("n_items"),
        join_list(value).alias("joined_text"),
    )


def compute_pattern_coverage(records_df: DataFrame) -> DataFrame:
    """Count the films' strings matched by each candidate pattern, before ranges or citations are removed."""
    pages_df = deduplicate_pages(records_df, CANDIDATE_PATTERNS)
    texts_df = pages_df.select(
        *(join_list(cell(key)).alias(key) for key in CANDIDATE_PATTERNS)
    )
    return pattern_coverage(texts_df, CANDIDATE_PATTERNS)


def find_unmatched_texts(records_df: DataFrame) -> DataFrame:
    """Return the films' strings that match none of their field's standard patterns, with the parser's output."""
    text, patterns = col("raw_text"), MONEY_PATTERNS
    is_unmatched = (
        when(
            col("field") == "Box office",
            unmatched(text, [patterns["worded_strict"], patterns["grouped_strict"]]),
        )
        .when(
            col("field") == "Budget",
            unmatched(
                collapse_money_range(text),
                [WORDED_AMOUNT_PATTERN, GROUPED_AMOUNT_PATTERN],
            ),
        )
        .otherwise(unmatched(text, [MINUTE_PATTERNS["minutes_start"]]))
    )
    keys = list(CANDIDATE_PATTERNS)
    return (
        extract_field_texts(deduplicate_pages(records_df, keys), keys)
        .filter(is_unmatched)
        .withColumn("parsed", _parse_numeric_field(keys))
    )
