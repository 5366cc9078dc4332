"""Incremental load job: apply new catalog and rating deliveries to the stored movies and ratings tables."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, isnull, lit

from reelmill import files
from reelmill.operators.joins import join_left_aggregate
from reelmill.plans.catalog.deliveries import CatalogTable
from reelmill.plans.loading import tables
from reelmill.plans.loading.job import stored_distribution
from reelmill.plans.movies.refresh import build_movies
from reelmill.plans.ratings.counts import sums_of
from reelmill.sinks.database import Database
from reelmill.sinks.folders import write_if_absent
from reelmill.sinks.progress import BatchProgress, log_progress
from reelmill.sources.tables import RATING_COLUMNS, SCHEMAS
from reelmill.workspace import materialize, release_materialized

# Load ID of the initial ratings load. If the table does not track that load separately, its row counts are
# saved up front and later subtracted from the counts for the whole table.
INITIAL_LOAD_ID = "starting-log"


def _count_rows_per_movie(
    ratings: DataFrame, less: DataFrame | None = None
) -> DataFrame:
    """Count total rows and rows with a null per movie, subtracting the baseline counts in ``less`` if given."""
    has_null = greatest(*map(isnull, RATING_COLUMNS))
    counts = ratings.select(
        "movie_id", lit(1).alias("n_rows"), has_null.cast("int").alias("n_incomplete")
    )
    if less is not None:
        counts = counts.union(less.selectExpr("movie_id", "-n_rows", "-n_incomplete"))
    return counts.groupBy("movie_id").agg(*sums_of(["n_rows", "n_incomplete"]))


class IncrementalDatabase:
    """Incrementally updates the ``movies`` and ``ratings`` tables of a database, keeping state in ``state_dir``.

    The state is the cleaned wiki table, each film's latest catalog record, and the ``catalog/quarantine`` and
    ``bad_ratings`` quarantines. Every step is idempotent, so an interrupted call can simply be retried.
    """

    def __init__(self, spark: SparkSession, database: Database, state_dir: str):
        self.spark = spark
        self.database = database
        self.state_dir = state_dir
        self.catalog = CatalogTable(spark, f"{state_dir}/catalog")

    def start(self, wiki: DataFrame, films: DataFrame, ratings: DataFrame) -> None:
        """Load the cleaned wiki table, the catalog (one row per ID) and the ratings, skipping any already stored."""
        write_if_absent(wiki, f"{self.state_dir}/wiki")
        self.catalog.start(films)
        if not self.database.exists(tables.MOVIES_TABLE):
            tables.publish_movies(
                build_movies(self._wiki, self.catalog.read()), self.database
            )
        if not self.database.exists(tables.RATINGS_TABLE):
            self.database.create(ratings, tables.RATINGS_TABLE, load=INITIAL_LOAD_ID)
        if not self._keeps_start_apart():
            write_if_absent(
                _count_rows_per_movie(ratings), f"{self.state_dir}/starting_counts"
            )

    def apply(
        self,
        catalog_path: str | None,
        ratings_path: str | None,
        rows_per_commit: int = tables.ROWS_PER_COMMIT,
        report: Callable[[BatchProgress], None] = log_progress,
    ) -> None:
        """Apply catalog updates from Parquet files and append ratings from CSV files.

        ``NA`` and similar markers are read as null, and bad records do not fail the run. Files may arrive in any
        order, across any number of runs and more than once. A ratings file modified since it was loaded is rejected.
        """
        files.require_inputs(self.spark, *filter(None, (catalog_path, ratings_path)))
        if catalog_path:
            feed = self.spark.read.schema(SCHEMAS["catalog_feed"]).parquet(
                catalog_path, recursiveFileLookup=True
            )
            self._refresh_movies(self.catalog.apply(feed))
        if ratings_path:
            tables.append_rating_files(
                self.spark,
                ratings_path,
                self.database,
                f"{self.state_dir}/bad_ratings",
                rows_per_commit,
                report=report,
            )

    def summary(self) -> DataFrame:
        """Return the stored movies with their rating counts.

        Also counts the rows appended since the initial load, and how many of those contain a null.
        """
        baseline_counts = (
            None if self._keeps_start_apart() else self._state("starting_counts")
        )
        ratings = tables.read_ratings(self.database, without=INITIAL_LOAD_ID)
        appended = _count_rows_per_movie(
            ratings, less=baseline_counts
        ).withColumnRenamed("n_rows", "n_appended")
        movies = stored_distribution(self.database, hot=[])
        return join_left_aggregate(movies, appended, "kaggle_id", "movie_id", hot=[])

    def _keeps_start_apart(self) -> bool:
        return self.database.has_load(tables.RATINGS_TABLE, INITIAL_LOAD_ID)

    def _state(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.state_dir}/{name}")

    @cached_property
    def _wiki(self) -> DataFrame:
        """The stored wiki table. It never changes, so file listing and schema inference only run once."""
        return self._state("wiki")

    def _refresh_movies(self, affected_ids: DataFrame) -> None:
        """Upsert or delete the movies in ``affected_ids``.

        The IDs, their films and the changes are materialized because each is read twice. This also gives the
        optimizer accurate size estimates for join planning.
        """
        affected_ids = materialize(affected_ids)
        films = materialize(self.catalog.read().join(affected_ids, "id", "left_semi"))
        current = build_movies(self._wiki, films)
        changes = affected_ids.toDF("kaggle_id").join(
            current.withColumn("deleted", lit(False)), "kaggle_id", "left"
        )
        typed_changes = materialize(
            tables.with_movie_types(changes.fillna({"deleted": True}), "deleted")
        )
        self.database.merge(typed_changes, tables.MOVIES_TABLE, "kaggle_id")
        release_materialized(affected_ids, films, typed_changes)
