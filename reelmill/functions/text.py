"""Regex matching and normalization for free text."""

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    when,
)

# Patterns for a title id, a citation marker such as "[12]" and a parenthetical.
TITLE_ID_PATTERN = r"tt\d{7}"
CITATION_PATTERN = r"\[\d+\]"
PARENTHETICAL_PATTERN = r"\([^)]*\)"


def to_java_pattern(pattern: str, ignore_case: bool = False) -> str:
    r"""Convert a pattern to a Java regex for scraped text, which often contains non-breaking spaces.

    ``\s`` matches all Unicode whitespace, ``\d`` matches only 0-9 and ``.`` matches anything but a line feed.
    """
    unicode_pattern = re.sub(
        r"\\.", lambda m: r"\p{IsWhite_Space}" if m[0] == r"\s" else m[0], pattern
    )
    return ("(?di)" if ignore_case else "(?d)") + unicode_pattern


def match_pattern(text: Column, pattern: str, ignore_case: bool = True) -> Column:
    """Return whether the pattern matches anywhere in the text."""
    return text.rlike(to_java_pattern(pattern, ignore_case))


def first_match(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Return the first match, or an empty string if there is none."""
    return regexp_extract(text, to_java_pattern(pattern, ignore_case), 0)


def extract_groups(
    text: Column, pattern: str, ignore_case: bool = False
) -> list[Column]:
    """Return one column per capture group of the first match. Empty or unmatched groups are null."""
    java_pattern = to_java_pattern(pattern, ignore_case)
    groups = range(1, re.compile(pattern).groups + 1)
    return [
        nullif(regexp_extract(text, java_pattern, group), lit("")) for group in groups
    ]


def replace_pattern(text: Column, pattern: str, replacement: str = "") -> Column:
    """Replace every match with a literal string."""
    return regexp_replace(
        text, to_java_pattern(pattern), re.sub(r"[\\$]", r"\\\g<0>", replacement)
    )


def extract_id(link: Column, pattern: str = TITLE_ID_PATTERN) -> Column:
    """Extract the first title id from a link, or return null. Longer ids are truncated to the pattern's length."""
    return nullif(first_match(link, pattern), lit(""))


def well_formed_id(text: Column) -> Column:
    """Return the text if it is exactly one title id, otherwise null."""
    return when(text.rlike(rf"\A{TITLE_ID_PATTERN}\z"), text)


def format_title_id(number: Column) -> Column:
    """Format a number as a zero-padded title id, or return null if it is out of range."""
    return when(
        number.between(0, 9_999_999),
        concat(lit("tt"), lpad(number.cast("string"), 7, "0")),
    )


def strip_citations(text: Column) -> Column:
    """Remove citation markers and any whitespace that follows them."""
    return replace_pattern(text, CITATION_PATTERN + r"\s*")


def is_blank(text: Column) -> Column:
    """Return whether a string is null or empty. Whitespace-only strings do not count as blank."""
    return text.isNull() | (text == "")


def blank_to_null(text: Column, null_tokens: Sequence[str] = ()) -> Column:
    """Replace empty strings and any of ``null_tokens`` with null."""
    return when(~text.isin("", *null_tokens), text)


def tidy_name(name: Column) -> Column:
    """Remove citations and parentheticals from a credited name and normalize its whitespace."""
    stripped = replace_pattern(
        replace_pattern(name, CITATION_PATTERN), PARENTHETICAL_PATTERN
    )
    return trim(replace_pattern(stripped, r"\s+", " "))


def simplify_title(title: Column) -> Column:
    """Normalize a title to lowercase letters and digits, dropping parentheticals. Return null if nothing remains."""
    normalized = replace_pattern(
        lower(replace_pattern(title, PARENTHETICAL_PATTERN)), r"[^\p{L}0-9]+"
    )
    return nullif(normalized, lit(""))


def _build_unaccent_map() -> dict[str, str]:
    """Map accented lowercase Latin letters to their base letters, based on their Unicode names."""
    names = {
        chr(code): unicodedata.name(chr(code), "")
        for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))
    }
    matches = {
        letter: re.match("LATIN SMALL LETTER ([A-Z]) WITH ", name)
        for letter, name in names.items()
    }
    return {letter: match[1].lower() for letter, match in matches.items() if match}


def fold_name(name: Column) -> Column:
    """Lowercase a name and strip accents, whitespace and punctuation. Return it unchanged if nothing would remain."""
    unaccent_map = _build_unaccent_map()
    unaccented = translate(
        lower(name), "".join(unaccent_map), "".join(unaccent_map.values())
    )
    return coalesce(
        nullif(replace_pattern(unaccented, r"[^\p{L}\p{N}]+"), lit("")), name
    )
