"""Row predicates for dirty data. Unlike plain SQL comparisons, each handles nulls explicitly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from reelmill.functions.cells import kind_of
from reelmill.functions.text import match_pattern


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_outside_domain(value: Column, allowed: Sequence) -> Column:
    """Return true if the value is null or not in ``allowed``."""
    return ~holds(value.isin(*allowed))


def is_mismatch(left: Column, right: Column) -> Column:
    """Return true if the two values differ. A null on either or both sides counts as a mismatch."""
    return ~holds(left == right)


def is_non_string(variant: Column) -> Column:
    """Return true if a variant holds a non-null value that is not a string."""
    return holds(~kind_of(variant).isin("string", "null"))


def unmatched(text: Column, patterns: Sequence[str]) -> Column:
    """Return true if the text is non-null and matches none of the patterns, ignoring case."""
    return holds(
        ~match_pattern(text, "|".join(f"(?:{pattern})" for pattern in patterns))
    )


def drop_rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows that meet a condition. Rows where it evaluates to null are kept."""
    return df.filter(~holds(condition))
