"""Document fingerprints for paragraph-level diffs, implemented as invertible Bloom lookup tables (IBLTs).

Follows Goodrich and Mitzenmacher (2011) and Eppstein et al. (SIGCOMM 2011). Each paragraph's digest is inserted
into one cell in each of three rows. A cell holds a count, the XOR of its digests and the XOR of their checksums.
Subtracting two tables cancels all common paragraphs, however many there are. A cell left with a single digest is
*pure*: the digest can be recovered, and peeling it from its other cells can make those pure too. If peeling stalls,
the difference was too large for the table, and the comparison is retried with a wider one.

A paragraph is a non-blank line with surrounding spaces trimmed; order and duplicates are ignored.
Tables are sparse and store only non-empty cells. Everything is a row-level built-in expression, so nothing is shuffled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from reelmill.functions.binding import let
from reelmill.llm.corpus import sanitize_text

N_TABLE_ROWS = 3
# Cells per table row in a fingerprint, enough to decode about 60 differing paragraphs.
INITIAL_WIDTH = 32
WIDTH_GROWTH_FACTOR = 16
# The last attempt has far more cells than a text can have paragraphs. Wider tables also peel in fewer rounds.
MAX_ATTEMPTS = 9
ROUNDS_PER_ATTEMPT = 12

_CELLS_TYPE = "array<struct<cell: bigint, count: int, digest: bigint, check: bigint>>"


def _make_cell(*values: Column) -> Column:
    return struct(
        *(
            value.alias(name)
            for name, value in zip(("cell", "count", "digest", "check"), values)
        )
    )


def _split_paragraphs(text: Column) -> Column:
    lines = split(replace(sanitize_text(text), lit("\r"), lit("\n")), "\n")
    return F.filter(transform(lines, lambda line: trim(line)), lambda line: line != "")


def _digest_to_entries(digest: Column, count: Column, width: Column) -> Column:
    """Return the cell updates that insert (``count`` = 1) or delete (``count`` = -1) a digest."""
    cell_indices = (
        row * width + pmod(xxhash64(lit(row), digest), width)
        for row in range(N_TABLE_ROWS)
    )
    return array(
        *(_make_cell(index, count, digest, xxhash64(digest)) for index in cell_indices)
    )


def _sum_by_cell(entries: Column) -> Column:
    """Sort the entries and aggregate them by cell, dropping cells that cancel to zero."""

    def merge_entries(a: Column, b: Column) -> Column:
        digest = a["digest"].bitwiseXOR(b["digest"])
        checksum = a["check"].bitwiseXOR(b["check"])
        return _make_cell(a["cell"], a["count"] + b["count"], digest, checksum)

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def sum_run(start: Column, stop: Column) -> Column:
            return aggregate(
                F.slice(sorted_entries, start + 2, stop - start - 1),
                sorted_entries[start],
                merge_entries,
            )

        def sum_runs(starts: Column) -> Column:
            return transform(
                starts,
                lambda start, i: sum_run(
                    start, coalesce(get(starts, i + 1), size(sorted_entries))
                ),
            )

        def index_if_run_start(entry: Column, index: Column) -> Column:
            return when(
                ~entry["cell"].eqNullSafe(get(sorted_entries, index - 1)["cell"]), index
            )

        return let(
            F.filter(
                transform(sorted_entries, index_if_run_start),
                lambda index: index.isNotNull(),
            ),
            sum_runs,
        )

    cells = let(sort_array(entries), aggregate_sorted)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["check"] != 0),
    )


def _table(digests: Column, width: Column) -> Column:
    return _sum_by_cell(
        flatten(
            transform(digests, lambda digest: _digest_to_entries(digest, lit(1), width))
        )
    )


def _subtract_tables(old: Column, new: Column) -> Column:
    negated = transform(
        new,
        lambda cell: _make_cell(
            cell["cell"], -cell["count"], cell["digest"], cell["check"]
        ),
    )
    return _sum_by_cell(concat(old, negated))


def _make_peel_state(
    cells: Column, removed: Column, added: Column, width: Column, is_stuck: Column
) -> Column:
    names = ("cells", "removed", "added", "width", "stuck")
    return struct(
        *(
            value.alias(name)
            for name, value in zip(names, (cells, removed, added, width, is_stuck))
        )
    )


def _peel(difference: Column, width: Column) -> Column:
    """Decode a table difference by peeling all pure cells in each round. ``cells`` is empty on success."""

    def find_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell["check"] == xxhash64(cell["digest"])),
        )
        return array_distinct(pure_cells["digest"])

    def build_inverse_entries(digests: Column, count: int) -> Column:
        return flatten(
            transform(
                digests, lambda digest: _digest_to_entries(digest, lit(-count), width)
            )
        )

    def peel_round(state: Column, _: Column) -> Column:
        def remove_digests(decoded: Column) -> Column:
            cells = _sum_by_cell(
                concat(
                    state["cells"],
                    build_inverse_entries(decoded[0], 1),
                    build_inverse_entries(decoded[1], -1),
                )
            )
            removed = concat(state["removed"], decoded[0])
            added = concat(state["added"], decoded[1])
            return _make_peel_state(
                cells, removed, added, width, size(decoded[0]) + size(decoded[1]) == 0
            )

        decoded = array(
            find_pure_digests(state["cells"], 1), find_pure_digests(state["cells"], -1)
        )
        return when(state["stuck"] | (size(state["cells"]) == 0), state).otherwise(
            let(decoded, remove_digests)
        )

    empty_array = array().cast("array<bigint>")
    initial_state = _make_peel_state(
        difference, empty_array, empty_array, width, lit(False)
    )
    return aggregate(
        array_repeat(lit(0), ROUNDS_PER_ATTEMPT), initial_state, peel_round
    )


def _build_diff_result(peel_state: Column, old_cells: Column) -> Column:
    n_old = (
        aggregate(old_cells["count"], lit(0), lambda acc, count: acc + count)
        / N_TABLE_ROWS
    )

    def to_result(state: Column) -> Column:
        is_complete = size(state["cells"]) == 0
        jaccard = try_divide(
            n_old - size(state["removed"]), n_old + size(state["added"])
        )
        return struct(
            is_complete.alias("complete"),
            when(is_complete, coalesce(jaccard, lit(1.0))).alias("likeness"),
            sort_array(state["removed"]).alias("removed"),
            sort_array(state["added"]).alias("added"),
            state["width"].alias("width"),
        )

    return let(peel_state, to_result)


def sketch(text: Column) -> Column:
    """Return a text's IBLT ``cells`` and its paragraph ``digests`` for building wider tables. Null counts as empty."""
    digests = array_distinct(
        transform(_split_paragraphs(text), lambda paragraph: xxhash64(paragraph))
    )
    return let(
        digests,
        lambda hashes: struct(
            hashes.alias("digests"), _table(hashes, lit(INITIAL_WIDTH)).alias("cells")
        ),
    )


def compare_sketches(old: Column, new: Column) -> Column:
    """Diff the sketches of two document versions, retrying with wider tables until peeling succeeds.

    Returns a struct with the digests of the ``removed`` and ``added`` paragraphs, the table ``width`` used,
    whether decoding is ``complete``, and ``likeness``: the Jaccard similarity of the two paragraph sets,
    which is 1 if both are empty.
    """

    def compare(pair: Column) -> Column:
        def retry(state: Column, width: Column) -> Column:
            difference = _subtract_tables(
                _table(pair[0]["digests"], width), _table(pair[1]["digests"], width)
            )
            return when(size(state["cells"]) == 0, state).otherwise(
                _peel(difference, width)
            )

        first_attempt = _peel(
            _subtract_tables(pair[0]["cells"], pair[1]["cells"]),
            lit(INITIAL_WIDTH).cast("bigint"),
        )
        widths = array(
            *(
                lit(INITIAL_WIDTH * WIDTH_GROWTH_FACTOR**attempt).cast("bigint")
                for attempt in range(1, MAX_ATTEMPTS)
            )
        )
        return _build_diff_result(
            aggregate(widths, first_attempt, retry), pair[0]["cells"]
        )

    return let(array(old, new), compare)


def serialize_sketch(text_sketch: Column) -> Column:
    """Serialize a sketch's table to at most about 4 kB of hex: the width, then ``;cell:count:digest:check`` per cell."""
    fields = ("cell", "count", "digest", "check")
    cells = transform(
        text_sketch["cells"],
        lambda cell: concat_ws(":", *(F.hex(cell[name]) for name in fields)),
    )
    return concat_ws(";", F.hex(lit(INITIAL_WIDTH)), cells)


def _parse_fingerprint(fingerprint: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        return _make_cell(
            *(conv(fields[index], 16, -10).cast("bigint") for index in range(4))
        )

    cells = F.filter(
        split(coalesce(fingerprint, lit("")), ";"), lambda _, index: index > 0
    )
    return transform(cells, lambda cell: let(split(cell, ":"), parse_cell)).cast(
        _CELLS_TYPE
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Like ``compare_sketches``, but using only serialized fingerprints. Null is treated as an empty text.

    If the difference is too large to decode, ``complete`` is false and ``likeness`` is null; fall back to
    ``compare_sketches`` for those texts.
    """

    def compare(pair: Column) -> Column:
        return _build_diff_result(
            _peel(
                _subtract_tables(pair[0], pair[1]), lit(INITIAL_WIDTH).cast("bigint")
            ),
            pair[0],
        )

    return let(array(_parse_fingerprint(old), _parse_fingerprint(new)), compare)


def select_paragraphs_by_digest(text: Column, digests: Column) -> Column:
    """Return the paragraphs of ``text`` whose digest is in ``digests``, in document order."""

    def filter_paragraphs(target_digests: Column) -> Column:
        return F.filter(
            _split_paragraphs(text),
            lambda paragraph: array_contains(target_digests, xxhash64(paragraph)),
        )

    return let(digests, filter_paragraphs)
