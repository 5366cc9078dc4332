"""Parse running times from free text."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from reelmill.functions.text import extract_groups

# Hours with optional minutes ("1 hr 35"), or minutes only ("95 min").
DURATION_PATTERN = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"


class DurationParts(NamedTuple):
    hours: Column
    extra_minutes: Column
    plain_minutes: Column


def parse_duration_parts(text: Column) -> DurationParts:
    """Extract the components of the first duration in a string. Missing components default to 0."""
    groups = extract_groups(text, DURATION_PATTERN)
    return DurationParts(
        *(coalesce(group.try_cast("double"), lit(0.0)) for group in groups)
    )


def parse_duration(text: Column) -> Column:
    """Return the first duration in minutes, or 0 if there is no match. Only null input returns null."""
    parts = parse_duration_parts(text)
    # A match has either hours or plain minutes, so the other term is 0.
    return (
        when(text.isNotNull(), 60) * parts.hours
        + parts.extra_minutes
        + parts.plain_minutes
    )
