"""Validate raw catalog rows and cast them to typed columns. Every row is either accepted or rejected with a reason."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, greatest, when

from reelmill.functions.casts import cast_lenient, cast_strict, text_to_boolean
from reelmill.functions.text import blank_to_null, is_blank
from reelmill.operators.dedup import dedup_keep_first
from reelmill.operators.filters import is_outside_domain
from reelmill.sources.tables import CATALOG_COLUMNS

COLUMN_TYPES = {
    "budget": "bigint",
    "id": "bigint",
    "popularity": "double",
    "release_date": "date",
    "revenue": "double",
    "runtime": "double",
    "vote_average": "double",
    "vote_count": "bigint",
}
REQUIRED_COLUMNS = ("budget",)
FLAG_VALUES = ("True", "False")


def _cast_column(name: str, strict: bool) -> Column:
    if strict:
        return cast_strict(
            blank_to_null(col(name)), COLUMN_TYPES[name], name in REQUIRED_COLUMNS
        )
    return cast_lenient(col(name), COLUMN_TYPES[name])


@cache
def _is_invalid(name: str, strict: bool) -> Column:
    cast_failed = _cast_column(name, strict).isNull()
    return (
        cast_failed if name in REQUIRED_COLUMNS else ~is_blank(col(name)) & cast_failed
    )


def has_invalid_value(strict: bool = False) -> Column:
    """Return whether any typed column of a raw row fails to cast. If ``strict``, a failed cast fails the job."""
    return greatest(*(_is_invalid(name, strict) for name in COLUMN_TYPES))


def bad_columns() -> Column:
    """Return the names of a raw row's typed columns that fail to cast."""
    return array_compact(
        array(*(when(_is_invalid(name, False), name) for name in COLUMN_TYPES))
    )


def is_accepted(strict: bool = False) -> Column:
    """Return whether a raw row is flagged as non-adult and all of its columns cast successfully."""
    not_adult = col("adult").eqNullSafe("False")
    # The first predicate is pushed down to the Parquet scan. The when() keeps strict casts from running on other rows.
    return not_adult & when(not_adult, ~has_invalid_value(strict))


@cache
def typed_columns() -> dict[str, Column]:
    """Return the cast expressions for a raw row that has passed validation. Blank strings become null."""
    return (
        {
            name: blank_to_null(col(name))
            for name in CATALOG_COLUMNS
            if name not in COLUMN_TYPES
        }
        | {name: text_to_boolean(col(name)) for name in ("adult", "video")}
        | {
            name: col(name).try_cast(data_type)
            for name, data_type in COLUMN_TYPES.items()
        }
    )


def get_accepted_rows(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid, non-adult rows with typed columns.

    If ``strict``, a failed cast in a non-adult row fails the job, regardless of which columns are selected.
    """
    return raw_df.filter(is_accepted(strict)).withColumns(typed_columns()).drop("adult")


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values, adding ``reason`` and ``bad_columns``."""
    reason = (
        when(is_outside_domain(col("adult"), FLAG_VALUES), "bad_flag")
        .when(col("adult") == "True", "adult")
        .otherwise("bad_value")
    )
    return raw_df.filter(~is_accepted()).withColumns(
        {"reason": reason, "bad_columns": bad_columns()}
    )


def deduplicate_by_id(catalog: DataFrame) -> DataFrame:
    """Keep the first row for each ``id``, dropping rows where it is null."""
    return dedup_keep_first(catalog.filter(col("id").isNotNull()), ["id"], ["row_no"])
