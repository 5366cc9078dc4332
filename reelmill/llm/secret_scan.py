"""Detect and redact credentials, including multi-part credentials that can only be identified from context.

A credential has up to three parts: an access identifier, a secret and an endpoint. Strong patterns are always
reported. Weak ones, such as a user name, a host or a random-looking string, are reported only if an interval join
finds a complementary part nearby in the same scope. A scope ends at a blank line, a ``[section]`` or a ``---``.

Only built-in Spark functions are used, and only documents that may contain a secret are materialized or shuffled.
"""

from collections import defaultdict
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    decode,
    encode,
    explode,
    expr,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from reelmill.functions.binding import let
from reelmill.llm.corpus import sanitize_text
from reelmill.operators.columns import compute_once
from reelmill.workspace import materialize

# Maximum gap, in code points, between two parts of the same credential.
MAX_CONTEXT_DISTANCE = 256
MASK = "[REDACTED]"
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


class Detector(NamedTuple):
    """A regex with a single capture group, which defines the span and must end where the match ends.

    Spans shorter than ``min_length`` are dropped. ``hint`` is a cheaper prefilter regex that occurs in every match.
    """

    kind: str
    pattern: str
    min_length: int = 1
    hint: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_KEY_CHAR = "[A-Za-z0-9+/_-]"
_ASSIGNMENT_OPERATOR = "[:=]"
# This single range covers every key character, and Java matches it about three times as fast as _KEY_CHAR.
_LONG_RUN = "[+-z]{24,}"
_ANY_VALUE = r"""[^\s"',;\[][^\s"',;]*"""
# A URL part stops at the next slash, so a search from one "://" never passes another and runs in linear time.
_URL_PART = r"[^\s:/@]++"
_HOST = r"([A-Za-z0-9][A-Za-z0-9.-]{0,251}[A-Za-z0-9](?::[0-9]{1,5})?)"

STRONG_DETECTORS = (
    Detector(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        6,
        _ASSIGNMENT_OPERATOR,
    ),
    Detector("access", "(AKIA[A-Z0-9]{16,})"),
    Detector("hex", "([0-9a-f]{24,})", hint=_LONG_RUN),
)
WEAK_SECRET_DETECTORS = (
    Detector(
        "password",
        rf"(?i)(?:password|passwd|passphrase|pwd|(?<![a-z])pass){_ASSIGNMENT}({_ANY_VALUE})",
        3,
        _ASSIGNMENT_OPERATOR,
    ),
    Detector(
        "password",
        rf"://{_URL_PART}:([^\s/@\[][^\s/@]*+)(?=@)",
        hint=_ASSIGNMENT_OPERATOR,
    ),
    Detector(
        "key",
        rf"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{30}})(?={_KEY_CHAR}*[A-Z])(?={_KEY_CHAR}*[a-z])(?={_KEY_CHAR}*[0-9])"
        rf"({_KEY_CHAR}+={{0,2}})",
        hint=_LONG_RUN,
    ),
)
WEAK_CONTEXT_DETECTORS = (
    Detector(
        "user",
        rf"(?i)(?<![a-z])(?:user|login|uid|account|client_?id)(?:_?name|[_ ]?s?id)?{_ASSIGNMENT}([\w.@+-]+)",
        2,
    ),
    Detector("user", rf"://({_URL_PART})(?=:[^\s/@]++@)"),
    Detector("endpoint", rf"://(?:[^\s/@]++@)?+{_HOST}"),
    Detector(
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?![a-z0-9+:]{{1,32}}://){_HOST}",
    ),
)
SCOPE_END_DETECTOR = Detector(
    "scope_end", r"(\n)(?=[ \t\r]*\n|\[[\w .-]{1,80}\]\r?\n|---)"
)
DETECTORS = (
    *STRONG_DETECTORS,
    *WEAK_SECRET_DETECTORS,
    *WEAK_CONTEXT_DETECTORS,
    SCOPE_END_DETECTOR,
)

# Pairs of kinds that confirm each other. Every pair includes a strong kind or a weak secret.
COMPLEMENTARY_KINDS = (
    ("access", "key"),
    ("access", "password"),
    ("access", "endpoint"),
    ("user", "assign"),
    ("user", "hex"),
    ("user", "key"),
    ("user", "password"),
    ("endpoint", "assign"),
    ("endpoint", "password"),
)


def _may_contain_secret(text: Column) -> Column:
    """Return whether any strong or weak-secret pattern matches.

    Each hint is evaluated once, and its patterns are evaluated only if it matches.
    """
    checks_by_hint = defaultdict(list)
    for detector in (*STRONG_DETECTORS, *WEAK_SECRET_DETECTORS):
        checks_by_hint[detector.hint].append(text.rlike(detector.pattern))
    return reduce(
        or_,
        (
            text.rlike(hint) & reduce(or_, checks)
            for hint, checks in checks_by_hint.items()
        ),
    )


def _find_matches(text: Column, detector_idx: int) -> Column:
    """Return a detector's matches, each with its end offset relative to the previous match, length and span length."""
    pattern = lit(DETECTORS[detector_idx].pattern)
    segments = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, 1).alias("span"),
    )
    return transform(
        segments,
        lambda segment, idx: struct(
            lit(detector_idx).alias("detector"),
            idx.alias("place"),
            (length(segment["gap"]) + length(segment["match"])).alias("step"),
            length(segment["match"]).alias("match_length"),
            length(segment["span"]).alias("length"),
        ),
    )


def _extract_secret_parts(candidates_df: DataFrame) -> DataFrame:
    """Return one row per credential part.

    Columns are ``serial``, ``scope``, ``detector``, ``kind``, ``start``, ``end``, ``is_strong`` and
    ``match_start``, the start of the full regex match including any prefix before the span.
    """
    matches = concat(
        *(
            _find_matches(col("text"), detector_idx)
            for detector_idx in range(len(DETECTORS))
        )
    )
    matches_df = candidates_df.select(
        "serial", sanitize_text("row.text").alias("text")
    ).select("serial", inline(matches))
    end = F.sum("step").over(Window.partitionBy("serial", "detector").orderBy("place"))
    offsets_df = (
        matches_df.filter(isnotnull("step"))
        .repartition("serial")
        .withColumn("end", end)
    )

    detector_col = col("detector")
    spans_df = offsets_df.filter(
        col("length")
        >= lit([detector.min_length for detector in DETECTORS])[detector_col]
    ).select(
        "serial",
        "detector",
        lit([detector.kind for detector in DETECTORS])[detector_col].alias("kind"),
        (col("end") - col("length")).alias("start"),
        (col("end") - col("match_length")).alias("match_start"),
        "end",
        (detector_col < len(STRONG_DETECTORS)).alias("is_strong"),
    )
    running_window = Window.partitionBy("serial").orderBy("start", "detector")
    is_scope_end = col("kind") == SCOPE_END_DETECTOR.kind
    max_strong_end = F.max(when(col("is_strong"), col("end")).otherwise(0)).over(
        running_window
    )
    scoped_df = spans_df.withColumns(
        {
            "scope": count_if(is_scope_end).over(running_window),
            "strong_until": max_strong_end,
        }
    )
    return scoped_df.filter(
        ~is_scope_end & expr("is_strong OR end > strong_until")
    ).drop("strong_until")


def _confirm_weak_parts(parts_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak parts that have a complementary part within ``max_distance``.

    Uses a binned range join, so only parts in the same scope and bin are compared.
    """

    def assign_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = floor((col("start") - margin) / max_distance)
        last_bin = floor((col("end") + margin) / max_distance)
        return df.withColumn("stretch", explode(sequence(first_bin, last_bin)))

    weak_df = assign_bins(parts_df.filter("NOT is_strong"), 0).alias("weak")
    other_df = assign_bins(parts_df, max_distance).alias("other")
    key_conditions = [
        col(f"weak.{name}") == col(f"other.{name}")
        for name in ("serial", "scope", "stretch")
    ]
    gap = expr("greatest(weak.start - other.end, other.start - weak.end)")
    kind_pairs = [
        f"{a}+{b}" for pair in COMPLEMENTARY_KINDS for a, b in (pair, pair[::-1])
    ]
    is_complementary = concat_ws("+", "weak.kind", "other.kind").isin(kind_pairs)
    return weak_df.join(
        other_df,
        [*key_conditions, gap.between(0, max_distance), is_complementary],
        "left_semi",
    ).drop("stretch")


def _scan(docs: DataFrame, max_distance: int, whole_matches: bool = False) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its detected ``spans``."""
    is_candidate = _may_contain_secret(coalesce("text", lit("")))
    row = struct("*").alias("row")
    candidates_df = materialize(
        docs.filter(is_candidate).select(
            row, monotonically_increasing_id().alias("serial")
        )
    )
    parts_df = materialize(_extract_secret_parts(candidates_df))
    strong_df = parts_df.filter("is_strong").withColumn(
        "start", col("match_start" if whole_matches else "start")
    )
    confirmed_df = strong_df.unionByName(_confirm_weak_parts(parts_df, max_distance))
    sorted_spans = sort_array(collect_set(struct("start", "detector", "kind", "end")))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    spans_df = confirmed_df.groupBy("serial").agg(spans.alias("spans"))

    empty_spans = array().cast(SPANS_TYPE)
    scanned_df = candidates_df.join(spans_df, "serial", "left").select(
        "row", coalesce("spans", empty_spans).alias("spans")
    )
    return scanned_df.unionByName(
        docs.filter(~is_candidate).select(row, empty_spans.alias("spans"))
    )


def find_secrets(
    docs: DataFrame,
    max_distance: int = MAX_CONTEXT_DISTANCE,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: structs of ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by start, then by ``DETECTORS`` order. Spans of different kinds may overlap, but a weak span
    contained in a strong one is dropped. Null or empty text has no spans. Rows are scanned independently, even if
    their ids are duplicated or null.

    The span of an assignment covers its value. With ``whole_matches`` it starts at the keyword, such as ``token``.
    """
    return _scan(docs.select("doc_id", "text"), max_distance, whole_matches).select(
        "row.doc_id", "spans"
    )


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each run of adjacent or overlapping spans with ``mask``. ``spans`` must not be empty.

    Starts and ends are sorted independently, and text is preserved wherever the next start is greater than the
    current end. Slicing the UTF-32 encoding allows constant-time indexing, so the cost is linear in text length.
    """

    def build_masked_text(inputs: Column) -> Column:
        def build_segment(end: Column, idx: Column) -> Column:
            next_start = get(inputs["starts"], idx + 1)
            n_bytes = coalesce(4 * (next_start - end), length(inputs["wide"]))
            unmasked_bytes = substring(
                inputs["wide"], (4 * end + 1).cast("int"), n_bytes.cast("int")
            )
            segment = decode(
                concat(lit(mask.encode("utf-32-be")), unmasked_bytes), "UTF-32"
            )
            return when(isnull(next_start) | (next_start > end), segment)

        prefix = left(text, inputs["starts"][0].cast("int"))
        return concat(prefix, array_join(transform(inputs["ends"], build_segment), ""))

    starts = sort_array(spans["start"]).alias("starts")
    ends = sort_array(spans["end"]).alias("ends")
    return let(
        struct(encode(text, "UTF-32").alias("wide"), starts, ends), build_masked_text
    )


def redact_secrets(
    docs: DataFrame,
    max_distance: int = MAX_CONTEXT_DISTANCE,
    mask: str = MASK,
    length_column: str = "",
) -> DataFrame:
    """Mask the spans reported by ``find_secrets`` in ``text``, preserving all rows and columns.

    If set, ``length_column`` is updated to the new length in code points. Rows without spans, such as those with
    null text, are unchanged.
    """
    has_spans = size("spans") > 0
    masked_text = when(
        has_spans, mask_spans(sanitize_text("row.text"), col("spans"), mask)
    )
    redacted_row = col("row").withField("text", col("masked"))
    if length_column:
        redacted_row = redacted_row.withField(
            length_column, length("masked").cast(docs.schema[length_column].dataType)
        )
    scanned_df = compute_once(_scan(docs, max_distance), masked=masked_text)
    return scanned_df.select(
        when(has_spans, redacted_row).otherwise(col("row")).alias("row")
    ).select("row.*")
