"""Validation of the rating log, and deduplication to the latest rating per user and movie."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, shiftleft, shiftright, when

from reelmill.operators.filters import holds
from reelmill.sinks.folders import write_by_status
from reelmill.sources.tables import RATING_COLUMNS

RATING_SCALE = tuple(step / 2 for step in range(1, 11))
# Epoch seconds for the years 1970 to 2099. Excludes placeholders such as 0 and millisecond timestamps.
FIRST_RATED, LAST_RATED = 1, 4_102_444_799


def has_plausible_time() -> Column:
    return col("rated_epoch").between(FIRST_RATED, LAST_RATED)


def _validation_rules() -> dict[str, Column]:
    """Map each error flag to the condition that a valid row must satisfy."""
    return {
        "no_user": col("user_id").isNotNull(),
        "no_movie": col("movie_id").isNotNull(),
        "bad_rating": col("rating").isin(*RATING_SCALE),
        "bad_time": has_plausible_time(),
    }


def is_valid() -> Column:
    """Check whether a row passes every rule. The conditions are simple enough for Parquet predicate pushdown."""
    return reduce(and_, _validation_rules().values())


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Filter to rows with a user, a movie, a rating on the scale and a plausible time. Duplicates are kept."""
    return ratings.filter(is_valid())


def pack_time_and_rating() -> Column:
    """Pack a valid row's timestamp and doubled rating into a 36-bit key that sorts by time, then rating.

    Spark uses hash aggregation for the max of an integer, but falls back to sort aggregation for a struct.
    """
    return shiftleft("rated_epoch", 4) + (col("rating") * 2).cast("bigint")


def unpack_rating_and_time(packed: Column) -> list[Column]:
    """Unpack a ``pack_time_and_rating`` value into ``rating`` and ``rated_epoch`` columns."""
    return [
        (packed % 16 / 2).alias("rating"),
        shiftright(packed, 4).alias("rated_epoch"),
    ]


def get_latest_ratings(
    valid_rows: DataFrame, user_keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return each user's latest valid rating of each movie, breaking timestamp ties by the higher rating.

    ``user_keys`` may include extra columns that are functionally dependent on the user and movie, such as a salt.
    """
    return valid_rows.groupBy(*user_keys, "movie_id").agg(
        *unpack_rating_and_time(F.max(pack_time_and_rating()))
    )


def split_by_validity(ratings: DataFrame, path: str) -> DataFrame:
    """Write each row with its error flags to ``status=valid`` or ``status=quarantined``, and return all rows."""
    error_flags = {name: ~holds(rule) for name, rule in _validation_rules().items()}
    status = when(greatest(*error_flags), "quarantined").otherwise("valid")
    return write_by_status(
        ratings.withColumns(error_flags).withColumn("status", status), path, "status"
    )


def build_validation_report(flagged: DataFrame) -> DataFrame:
    """Count rows and exact duplicates for each combination of error flags."""
    row_counts = flagged.groupBy(*_validation_rules(), *RATING_COLUMNS).agg(
        count("*").alias("copies")
    )
    return row_counts.groupBy(*_validation_rules()).agg(
        F.sum("copies").alias("n_rows"), F.sum(col("copies") - 1).alias("n_repeats")
    )
