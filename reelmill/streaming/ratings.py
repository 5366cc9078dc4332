"""Aggregate tables updated incrementally from the rating stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    date_from_unix_date,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
)

from reelmill.functions.casts import SECONDS_PER_DAY
from reelmill.operators.intervals import merge_intervals
from reelmill.operators.reshape import group_count
from reelmill.operators.skew import prefilter_by_keys
from reelmill.plans.catalog.lists import genres_or_default
from reelmill.plans.ratings.activity import rated_day
from reelmill.plans.ratings.counts import sums_of
from reelmill.plans.ratings.validity import valid_ratings
from reelmill.sinks.sorted_log import SortedLog
from reelmill.sources.tables import RATING_COLUMNS, SCHEMAS
from reelmill.streaming.batches import StreamedTable
from reelmill.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)


def _mean_rating() -> Column:
    return (col("points") / col("n_ratings")).alias("mean_rating")


class RatingCounts(StreamedTable):
    """Count ``n`` of ratings with a non-null user per movie and rating value, including off-scale values."""

    key = ("movie_id", "rating")

    def contribution(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return group_count(batch_df, ["movie_id", "rating"], "user_id")

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("movie_id", "rating").agg(*sums_of(["n"]))


class DailyRatings(StreamedTable):
    """Count and mean of distinct valid ratings per UTC day, with the number of duplicates received.

    Ratings from earlier batches are kept compacted and sorted by event time, so deduplicating a batch
    reads only the days it contains.
    """

    key = ("day",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{SCHEMAS['ratings']}, copies bigint, day_no int, is_new boolean"
        self.seen = SortedLog(
            spark, f"{folder}/seen", schema, ["day_no", "rated_epoch"]
        )

    def contribution(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        deduped_df = (
            valid_ratings(batch_df)
            .groupBy(*RATING_COLUMNS)
            .agg(count("*").alias("copies"))
        )
        dated_df = deduped_df.withColumn("day_no", unix_date(rated_day()))
        flagged_df = self._record(dated_df, batch_id)
        new_count = col("is_new").cast("bigint")
        return flagged_df.select(
            rated_day().alias("day"),
            new_count.alias("n_ratings"),
            (col("copies") - new_count).alias("n_repeats"),
            (col("rating") * new_count).alias("points"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("day").agg(*sums_of(["n_ratings", "n_repeats", "points"]))

    def read(self) -> DataFrame:
        return self.table.read().select("day", "n_ratings", "n_repeats", _mean_rating())

    def _record(self, dated_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's distinct ratings to the log with an ``is_new`` flag, and return the stored rows."""
        if batch_id == 0:
            return self.seen.append(dated_df.withColumn("is_new", lit(True)), batch_id)
        incoming_df, metrics = materialize_with_metrics(
            dated_df, days=array_join(collect_set("day_no"), ",")
        )
        history_df = self.seen.before(batch_id).filter(
            f"is_new AND day_no IN ({metrics['days'] or 'NULL'})"
        )
        # A small batch is broadcast to prefilter the history, which avoids shuffling it.
        seen_df = prefilter_by_keys(history_df, incoming_df, RATING_COLUMNS).selectExpr(
            "day_no", *RATING_COLUMNS, "false AS is_new"
        )
        # The join keys are unique on both sides and start with event time, so a sort-merge join
        # produces balanced partitions that are already in the log's sort order.
        join_keys = ["day_no", "rated_epoch", "user_id", "movie_id", "rating"]
        joined_df = incoming_df.join(seen_df.hint("merge"), join_keys, "left")
        flagged_df = self.seen.append(
            joined_df.fillna({"is_new": True}), batch_id, rebalance=False
        )
        release_materialized(incoming_df)
        return flagged_df


class GenreActivity(StreamedTable):
    """Count and mean of valid ratings per genre, in sliding windows of whole weeks aligned to 1970-01-01."""

    key = ("genre", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        genres: DataFrame,
        weeks_per_window: int = 4,
    ):
        super().__init__(spark, folder)
        self._genres = materialize(genres)
        self._weeks_per_window = weeks_per_window

    def contribution(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        week = floor(col("rated_epoch") / (7 * SECONDS_PER_DAY)).cast("int")
        weekly_df = (
            valid_ratings(batch_df)
            .groupBy("movie_id", week.alias("week"))
            .agg(count("*").alias("n_ratings"), F.sum("rating").alias("points"))
        )
        genre = explode(genres_or_default(col("genres")))
        with_genre_df = weekly_df.join(self._genres, "movie_id", "left").withColumn(
            "genre", genre
        )
        window_start_week = explode(
            sequence(col("week") - (self._weeks_per_window - 1), "week")
        )
        return with_genre_df.withColumn("first_week", window_start_week).select(
            "genre",
            date_from_unix_date(col("first_week") * 7).alias("window_start"),
            "n_ratings",
            "points",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("genre", "window_start").agg(
            *sums_of(["n_ratings", "points"])
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "genre", "window_start", "n_ratings", _mean_rating()
        )


class RatingSessions(StreamedTable):
    """Per-user sessions of valid ratings at most ``gap_seconds`` apart. A late rating may merge two sessions."""

    key = ("user_id",)

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 1800):
        super().__init__(spark, folder)
        self._gap_seconds = gap_seconds

    def contribution(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return valid_ratings(batch_df).select(
            "user_id",
            col("rated_epoch").alias("first_epoch"),
            col("rated_epoch").alias("last_epoch"),
            lit(1).cast("bigint").alias("n_ratings"),
            col("rating").alias("points"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        sum_cols = ["n_ratings", "points"]
        return merge_intervals(
            df, "user_id", "first_epoch", "last_epoch", self._gap_seconds, sum_cols
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "user_id", "first_epoch", "last_epoch", "n_ratings", _mean_rating()
        )
