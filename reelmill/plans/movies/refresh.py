"""Incrementally refresh a stored movies table, recomputing only the films affected by catalog updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    when,
)

from reelmill.operators.dedup import dedup_keep_first
from reelmill.plans.movies.reconcile import MOVIE_COLUMNS, join_sources, reconcile_pairs
from reelmill.sinks.merged_table import MergedTable
from reelmill.workspace import materialize_with_metrics


def build_movies(wiki: DataFrame, films: DataFrame) -> DataFrame:
    """Build movie rows from a cleaned wiki table and a catalog with one row per ``id``."""
    return reconcile_pairs(
        join_sources(wiki, films.withColumn("row_no", col("id")))
    ).select(*MOVIE_COLUMNS)


def _get_latest_rows(rows: DataFrame) -> DataFrame:
    return dedup_keep_first(rows, ["kaggle_id"], [desc("version")])


def _diff_movies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return inserted, updated and deleted movies, with ``change`` and ``changed_columns``.

    Deleted movies keep their old values; all others have their new values.
    """
    joined = old.select("kaggle_id", struct(*MOVIE_COLUMNS).alias("old")).join(
        new.select("kaggle_id", struct(*MOVIE_COLUMNS).alias("new")),
        "kaggle_id",
        "full",
    )
    before, after = col("old"), col("new")
    is_update = before.isNotNull() & after.isNotNull()
    changed_cols = [
        when(is_update & ~before[name].eqNullSafe(after[name]), name)
        for name in sorted(MOVIE_COLUMNS)
    ]
    changes = joined.filter(~before.eqNullSafe(after)).select(
        coalesce(after, before).alias("movie"),
        when(is_update, "updated")
        .when(before.isNull(), "inserted")
        .otherwise("deleted")
        .alias("change"),
        array_compact(array(*changed_cols)).alias("changed_columns"),
    )
    return changes.select("movie.*", "change", "changed_columns")


class MoviesTable:
    """A stored movies table built from a cleaned wiki table and a catalog with one row per ``id``."""

    def __init__(self, spark: SparkSession, path: str, wiki: DataFrame):
        self.rows = MergedTable(spark, path, ["kaggle_id"], _get_latest_rows)
        self._wiki = wiki

    def start(self, films: DataFrame) -> None:
        """Run the initial full load, unless the table is already initialized."""
        metadata_cols = {"deleted": lit(False), "version": lit(0)}
        self.rows.merge(
            build_movies(self._wiki, films).withColumns(metadata_cols), version=0
        )

    def read(self) -> DataFrame:
        return self.rows.read().filter(~col("deleted")).select(*MOVIE_COLUMNS)

    def refresh(self, films: DataFrame, affected_ids: DataFrame) -> DataFrame:
        """Upsert or soft-delete the movies whose ``id`` is in ``affected_ids`` to match the catalog.

        Returns every movie in the old or new table, with its ``change`` and ``changed_columns``.
        """
        stored = self.read()
        old = stored.join(affected_ids.toDF("kaggle_id"), "kaggle_id", "left_semi")
        new = build_movies(self._wiki, films.join(affected_ids, "id", "left_semi"))
        changes, metrics = materialize_with_metrics(
            _diff_movies(old, new), n=count("*")
        )
        if metrics["n"]:
            metadata_cols = {
                "deleted": col("change") == "deleted",
                "version": lit(self.rows.version + 1),
            }
            self.rows.merge(
                changes.withColumns(metadata_cols).select(
                    *MOVIE_COLUMNS, *metadata_cols
                )
            )
        unchanged = stored.join(changes, "kaggle_id", "left_anti").withColumns(
            {
                "change": lit("unchanged"),
                "changed_columns": array().cast("array<string>"),
            }
        )
        return changes.unionByName(unchanged)
