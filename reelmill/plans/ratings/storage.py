"""Rating storage: an export partitioned by month, and a table of each user's current rating of each film."""

import calendar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    shiftleft,
    shiftright,
    when,
)

from reelmill import files
from reelmill.functions.casts import SECONDS_PER_DAY, epoch_to_date, epoch_to_timestamp
from reelmill.operators.filters import holds
from reelmill.plans.ratings.validity import (
    has_plausible_time,
    pack_time_and_rating,
    unpack_rating_and_time,
    valid_ratings,
)
from reelmill.sinks.folders import (
    commit_pending_replacements,
    publishing,
    write_partitioned,
)
from reelmill.sinks.merged_table import MergedTable
from reelmill.sources.tables import RATING_COLUMNS, SCHEMAS

UNKNOWN_MONTH = "unknown"

# Sized so that the merge version and the 36-bit packed time and rating fit in one signed 64-bit integer.
VERSION_BITS = 27
MAX_VERSION = 2**VERSION_BITS - 1


def _in_month(month: str) -> Column:
    """Return the filter for a month's partition, as a range predicate that can be pushed down to the scan."""
    if month == UNKNOWN_MONTH:
        return ~holds(has_plausible_time())
    year, month_number = map(int, month.split("-"))
    start_epoch = calendar.timegm((year, month_number, 1, 0, 0, 0))
    end_epoch = (
        start_epoch + calendar.monthrange(year, month_number)[1] * SECONDS_PER_DAY - 1
    )
    return has_plausible_time() & col("rated_epoch").between(start_epoch, end_epoch)


def _with_timestamp(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn(
        "rated_at", when(has_plausible_time(), epoch_to_timestamp(col("rated_epoch")))
    )


class MonthlyExport:
    """Ratings with a timestamp column, partitioned by UTC month, with a separate partition for implausible times.

    Opening the export completes any rewrite that was interrupted while swapping in its partition directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        commit_pending_replacements(spark, path)

    def write(self, ratings: DataFrame) -> None:
        """Write all monthly partitions. The path must not be in use yet."""
        month = when(
            has_plausible_time(),
            epoch_to_date(col("rated_epoch")).cast("string").substr(1, 7),
        )
        write_partitioned(
            _with_timestamp(ratings).withColumn(
                "month", month.otherwise(UNKNOWN_MONTH)
            ),
            self.path,
            "month",
        )

    def rewrite(self, ratings: DataFrame, month: str) -> None:
        """Overwrite one ``yyyy-MM`` partition with the ratings from that month."""
        with publishing(
            self.spark, f"{self.path}/month={month}", replace=True
        ) as staging_path:
            _with_timestamp(ratings.filter(_in_month(month))).hint(
                "rebalance"
            ).write.parquet(staging_path)

    def months(self) -> list[str]:
        """List the month partitions in order, excluding ``UNKNOWN_MONTH``."""
        months = (
            name.removeprefix("month=")
            for name in files.list_child_names(self.spark, self.path)
        )
        return [month for month in months if month != UNKNOWN_MONTH]

    def read(self) -> DataFrame:
        schema = f"{SCHEMAS['ratings']}, rated_at timestamp_ntz, month string"
        return self.spark.read.schema(schema).parquet(self.path)

    def summary(self) -> DataFrame:
        return (
            self.read()
            .groupBy("month")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("movie_id").alias("n_movies"),
                F.min("rated_at").alias("first_at"),
                F.max("rated_at").alias("last_at"),
            )
        )


def _keep_latest(rows: DataFrame) -> DataFrame:
    # Break ties by earliest merge version, so that a duplicate rating does not count as an update.
    inverted_version = MAX_VERSION - col("changed_in")
    max_packed = F.max(
        shiftleft(pack_time_and_rating(), VERSION_BITS) + inverted_version
    )
    return rows.groupBy("user_id", "movie_id").agg(
        *unpack_rating_and_time(shiftright(max_packed, VERSION_BITS)),
        F.min("added_in").alias("added_in"),
        (MAX_VERSION - max_packed.bitwiseAND(MAX_VERSION))
        .cast("int")
        .alias("changed_in"),
    )


class CurrentRatingsTable:
    """Each user's latest valid rating of each movie, with the versions that inserted and last updated it."""

    def __init__(self, spark: SparkSession, path: str):
        self.rows = MergedTable(spark, path, ["user_id", "movie_id"], _keep_latest)

    def merge(self, ratings: DataFrame, version: int | None = None) -> None:
        """Upsert valid ratings as ``version`` (default: the next one). Late-arriving older ratings are ignored."""
        if version is None:
            version = self.rows.version + 1
        version_cols = {"added_in": lit(version), "changed_in": lit(version)}
        self.rows.merge(
            valid_ratings(ratings).select(*RATING_COLUMNS).withColumns(version_cols),
            version,
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return all current ratings, labelled ``inserted``, ``updated`` or ``unchanged`` since ``version``."""
        change_type = (
            when(col("added_in") > version, "inserted")
            .when(col("changed_in") > version, "updated")
            .otherwise("unchanged")
        )
        return self.rows.read().select(*RATING_COLUMNS, change_type.alias("change"))
