"""Functions for semi-structured records stored as ``MAP<STRING, VARIANT>``.

Key matching is case- and whitespace-sensitive. A key whose value is JSON null counts as present.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    coalesce,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    to_variant_object,
    when,
)

RECORD_TYPE = "map<string,variant>"


def has_key(record: Column, key: str) -> Column:
    return record[key].isNotNull()


def first_present(record: Column, keys: Sequence[str]) -> Column:
    """Return the value of the first of ``keys`` that is present in the record."""
    return coalesce(*(record[key] for key in keys))


def present_keys(record: Column, keys: Sequence[str]) -> Column:
    """Return the subset of ``keys`` present in the record, in the given order."""
    return array_intersect(lit(list(keys)), map_keys(record))


def select_keys(record: Column, keys: Sequence[str]) -> Column:
    return map_filter(record, lambda key, _: key.isin(*keys))


def drop_keys(record: Column, keys: Sequence[str]) -> Column:
    return map_filter(record, lambda key, _: ~key.isin(*keys))


def update_fields(
    record: Column, updates: Mapping[str, Column], drop: Sequence[str] = ()
) -> Column:
    """Set the keys in ``updates`` and remove those in ``drop``. Setting a key to SQL null also removes it."""
    new_entries = map_from_arrays(lit(list(updates)), array(*updates.values()))
    unchanged_entries = drop_keys(record, [*updates, *drop])
    return map_concat(
        unchanged_entries, map_filter(new_entries, lambda _, value: value.isNotNull())
    )


def merge_aliases(record: Column, aliases: Mapping[str, Sequence[str]]) -> Column:
    """Set each target key from its first present alias, falling back to its own value, and drop the aliases."""
    merged = {
        target: first_present(record, [*names, target])
        for target, names in aliases.items()
    }
    return update_fields(
        record, merged, drop=[name for names in aliases.values() for name in names]
    )


def nest_keys(record: Column, keys: Sequence[str], parent_key: str) -> Column:
    """Move ``keys`` into a nested object under ``parent_key``. The object is not added if it would be empty."""
    any_present = arrays_overlap(map_keys(record), lit(list(keys)))
    nested = when(any_present, to_variant_object(select_keys(record, keys))).otherwise(
        record[parent_key]
    )
    return update_fields(record, {parent_key: nested}, drop=keys)


def matches_key_conditions(
    record: Column,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> Column:
    """Return whether a record has at least one key in ``any_of``, all in ``all_of`` and none in ``none_of``."""
    conditions = [has_key(record, key) for key in all_of] + [
        ~has_key(record, key) for key in none_of
    ]
    if any_of:
        conditions.append(first_present(record, any_of).isNotNull())
    return reduce(and_, conditions, lit(True))
