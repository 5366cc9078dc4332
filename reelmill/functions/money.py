"""Parse dollar amounts from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from reelmill.functions.casts import raise_error_when
from reelmill.functions.text import (
    blank_to_null,
    first_match,
    replace_pattern,
    strip_citations,
)

# Patterns for a range's lower bound ("$10–"), an amount with a scale word ("$1.5 million") and an amount with
# thousands separators ("$1,500,000").
RANGE_START_PATTERN = r"\$.*[-—–](?![a-z])"
WORDED_AMOUNT_PATTERN = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
GROUPED_AMOUNT_PATTERN = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"


def collapse_money_range(text: Column) -> Column:
    """Reduce ``$10–12 million`` to its upper bound.

    The rule reaches to the last dash of the line, so a later span of years erases the amount.
    """
    return replace_pattern(text, RANGE_START_PATTERN, "$")


def parse_money(
    text: Column, drop_citations: bool = False, strict: bool = False
) -> Column:
    """Parse the first dollar amount in a string, or return null.

    Set ``drop_citations`` to also parse ``$6 [2] million``. A single dot is treated as a decimal point; an
    amount with multiple dots returns null, or fails the job if ``strict``.
    """
    cleaned = collapse_money_range(text)
    if drop_citations:
        cleaned = strip_citations(cleaned)
    token = first_match(
        cleaned, f"{WORDED_AMOUNT_PATTERN}|{GROUPED_AMOUNT_PATTERN}", ignore_case=True
    )
    # A failed cast throws an expensive exception internally, so skip the cast when nothing matched.
    number = regexp_replace(blank_to_null(token), r"[^\d.]", "").try_cast("double")
    multiplier = (
        when(token.rlike("[mM]"), 1e6).when(token.rlike("[bB]"), 1e9).otherwise(1.0)
    )
    amount = number * multiplier
    if strict:
        return raise_error_when(
            (token != "") & number.isNull(), "Amount with several dots", token, amount
        )
    return amount
