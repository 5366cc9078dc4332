"""Helpers for building small test corpora. All words, languages and low-quality texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "to", "mi", "no", "shi", "ra", "ya"],
    "br": ["brun", "schl", "ecke", "ung", "ver", "tz", "ö", "heit", "pf", "ach"],
    "el": ["λο", "γος", "και", "της", "μα", "νε", "ρι", "στο", "πα", "δη"],
}

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "key",
    "digest",
    "signature",
    "node",
    "serial",
    "length",
    "size",
    "block",
    "rank",
    "uri",
    "row_no",
    "spans",
    "score",
    "quality",
    "offset",
    "start",
    "piece",
    "unseen",
    "token_ids",
    "class_id",
    "_level",
    "a.b",
)


def words(seed: int, n: int, language: str = "ka") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(n)
    ]


def prose(seed: int, n: int = 80, language: str = "ka") -> str:
    """Generate a text of `n` words, with eight words per sentence and two sentences per line."""
    tokens = words(seed, n, language)
    sentences = [" ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, n, 8)]
    return "\n".join(
        " ".join(sentences[i : i + 2]) for i in range(0, len(sentences), 2)
    )


def junk(seed: int, n: int = 80) -> str:
    tokens = words(seed, n)
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:2] * (n // 2)),
        "$$$ ".join(tokens),
    ][seed % 4]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = words(rng.getrandbits(32), 1)[0] + "kiki"
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    (7, None),
    (-3, ""),
    (2**62 + 1, " \n\t "),
    (None, prose(1)),
    (None, None),
    (5, prose(2)),
    (5, prose(2)),
    (5, prose(3)),
    (9, "12 345 !?"),
    (
        10,
        "\ufeffİß 漢字 \U0001f600\u0301\x00 it's\r\n\r\n  <|endoftext|>x\u00a0 y\u3000 z  ",
    ),
    (11, prose(4, 60_000)),
    (12, "a" * 50_000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang]) tuples, adding extra columns with conflicting names."""
    padded_rows = [
        (*row, None)[:3] + ("extra",) * len(CONFLICTING_COLUMN_NAMES) for row in rows
    ]
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    return create_df(
        spark, padded_rows, f"doc_id bigint, text string, lang string, {extra_schema}"
    )
