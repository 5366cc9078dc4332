"""Operators that add, fill, rename or drop columns."""

import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

# A column is sparse if at least this percentage of its values is null.
SPARSE_PERCENT = 90


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def unpivot_cases(label_col: str, cases: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per case: its name in ``label_col``, then its columns."""
    structs = [
        struct(lit(case).alias(label_col), *alias_columns(columns))
        for case, columns in cases.items()
    ]
    return inline(array(*structs))


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Predicate pushdown inlines a projected expression into every predicate, so four filters on one
    parsed record would parse it five times. Predicates on a generator's output are not pushed down.
    """
    return df.select("*", inline(array(struct(*alias_columns(columns)))))


def collect_column_keys(keys_df: DataFrame, max_columns: int | None = None) -> list:
    """Collect the keys that will become columns, raising ``ValueError`` if there are more than ``max_columns``."""
    if max_columns is None:
        return keys_df.collect()
    key_rows = keys_df.limit(max_columns + 1).collect()
    if len(key_rows) > max_columns:
        raise ValueError(
            f"The data calls for more than {max_columns} columns; keep it in long form"
        )
    return key_rows


def sanitize_column_names(
    keys: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map each key to a unique column name of lowercase ASCII letters, digits and underscores.

    Colliding keys, such as ``Budget`` and ``budget``, get numeric suffixes in sorted order.
    """
    used_names = {name.lower() for name in taken}
    names = {}
    for key in sorted(keys):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFKD", key)
            if not unicodedata.combining(c)
        )
        base_name = "_".join(
            re.findall("[a-z0-9]+", unaccented.lower().replace("(s)", "s"))
        )
        if not base_name[:1].isalpha():
            base_name = f"field_{base_name}".rstrip("_")
        name, suffix = base_name, 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        names[key] = name
    return names


def is_dense(n_null, n_rows, sparse_percent: int = SPARSE_PERCENT):
    """Check whether less than ``sparse_percent`` percent of the rows are null. Accepts numbers or columns."""
    return n_null * 100 < n_rows * sparse_percent


def drop_sparse_columns(
    df: DataFrame, sparse_percent: int = SPARSE_PERCENT, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop mostly null columns, except those in ``keep``. All columns are profiled in a single pass."""
    n_rows, *non_null_counts = df.agg(
        count("*"), *(count(named(name)) for name in df.columns)
    ).first()
    retained_cols = [
        name
        for name, n_non_null in zip(df.columns, non_null_counts)
        if name in keep or is_dense(n_rows - n_non_null, n_rows, sparse_percent)
    ]
    return df.select(*map(named, retained_cols))


def fill_zero_from(primary: Column, fallback: Column) -> Column:
    """Use ``fallback`` where ``primary`` is 0, the sentinel for "unknown". A null ``primary`` stays null."""
    return when(primary == 0, fallback).otherwise(primary)
