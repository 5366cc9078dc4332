"""Repair catalog records split across two rows by an unquoted line break in the overview.

The first row ends with the start of the overview. The second row starts with the remainder, so its fields
are shifted into the wrong columns and cleaning rejects it, losing the film's title, date and metrics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws

from reelmill.operators.filters import is_outside_domain
from reelmill.operators.ordering import with_position
from reelmill.plans.catalog.cleaning import FLAG_VALUES
from reelmill.sources.tables import CATALOG_COLUMNS

_SPLIT_COLUMN_INDEX = CATALOG_COLUMNS.index("overview")
_BEFORE = CATALOG_COLUMNS[:_SPLIT_COLUMN_INDEX]
_AFTER = CATALOG_COLUMNS[_SPLIT_COLUMN_INDEX + 1 :]


def _all_blank(columns: Sequence[str]) -> Column:
    return concat_ws("", *columns) == ""


def merge_split_rows(raw_df: DataFrame) -> DataFrame:
    """Merge each pair of consecutive fragments into one raw row, keeping the first fragment's ``row_no``."""
    positions_df = with_position(raw_df.select("row_no"), ["row_no"])
    first_halves_df = raw_df.filter(
        col("adult").isin(*FLAG_VALUES) & _all_blank(_AFTER)
    ).join(positions_df, "row_no")
    shifted_df = raw_df.filter(
        is_outside_domain(col("adult"), FLAG_VALUES)
        & _all_blank(CATALOG_COLUMNS[-_SPLIT_COLUMN_INDEX:])
    )
    second_halves_df = shifted_df.join(positions_df, "row_no").select(
        (col("position") - 1).alias("position"),
        *(
            col(source).alias(target)
            for source, target in zip(CATALOG_COLUMNS, ("rest", *_AFTER))
        ),
    )
    joined_df = first_halves_df.drop(*_AFTER).join(second_halves_df, "position")
    return joined_df.select(
        "row_no",
        *_BEFORE,
        concat_ws("\n", "overview", "rest").alias("overview"),
        *_AFTER,
    )
