"""Parse dates from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, concat, lit, regexp_extract

from reelmill.functions.casts import raise_error_when
from reelmill.functions.text import blank_to_null, first_match, to_java_pattern

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Supported formats, most precise first: "July 11, 1990", "1990-07-11", "July 1990" and "1990".
DATE_PATTERNS = (
    r"MONTH\s[123]\d,\s\d{4}",
    r"\d{4}.[01]\d.[123]\d",
    r"MONTH\s\d{4}",
    r"\d{4}",
)
# The same formats, also matching days 1-9 of the month.
ALL_DAYS_DATE_PATTERNS = (
    r"MONTH\s[0-3]?\d,\s\d{4}",
    r"\d{4}.[01]\d.[0-3]\d",
    r"MONTH\s\d{4}",
    r"\d{4}",
)


def parse_date_text(
    text: Column, all_days: bool = False, strict: bool = False
) -> Column:
    """Parse the first date in a string, or return null. A missing month or day defaults to 1.

    By default only days 10 and later are matched, so ``July 4, 1996`` is parsed as just the year;
    set ``all_days`` to match days 1-9 too. An invalid date returns null, or fails the job if
    ``strict``.
    """
    date_pattern = "|".join(ALL_DAYS_DATE_PATTERNS if all_days else DATE_PATTERNS)
    token = first_match(text, date_pattern.replace("MONTH", f"(?:{'|'.join(MONTHS)})"))

    def extract_part(pattern: str, *null_tokens: str) -> Column:
        return blank_to_null(
            regexp_extract(token, to_java_pattern(pattern), 1), null_tokens
        )

    year = extract_part(r"(\d{4})", "0000")
    month_from_name = array_position(
        lit(list(MONTHS)), extract_part("^([A-Za-z]+)")
    ).cast("string")
    month = coalesce(extract_part(r"^\d{4}.(\d\d)"), month_from_name, lit("1"))
    day = coalesce(extract_part(r"^(?:\d{4}.\d\d.|[A-Za-z]+\s)(\d\d?)(?!\d)"), lit("1"))
    date = concat(year, lit("-"), month, lit("-"), day).try_cast("date")
    if strict:
        return raise_error_when(
            (token != "") & date.isNull(), "Impossible date", token, date
        )
    return date


def decade_of(date: Column) -> Column:
    """Return a date's year rounded down to the start of its decade."""
    return F.year(date) - F.year(date) % 10
