"""A movies table updated incrementally from a stream of scraped pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmill.operators.dedup import dedup_keep_first
from reelmill.operators.filters import drop_rows_where
from reelmill.operators.records import parse_records
from reelmill.operators.skew import find_hot_keys
from reelmill.plans.movies.reconcile import (
    MOVIE_COLUMNS,
    is_suspect_match,
    movie_column,
    join_sources,
)
from reelmill.plans.wiki.cleaning import clean_wiki_records
from reelmill.streaming.batches import StreamedTable
from reelmill.workspace import materialize


class StreamedMovies(StreamedTable):
    """Joins a cleaned catalog with a stream of scraped pages (``record_no``, ``record_json``).

    Each film keeps the page with the lowest ``record_no``, regardless of arrival order. Suspect matches are
    stored and filtered out on read, because they must still take precedence over higher-numbered pages.
    """

    key = ("row_no",)

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        self._catalog = materialize(catalog)
        self._hot = find_hot_keys(self._catalog, ["imdb_id"])

    def contribution(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        joined_df = join_sources(
            clean_wiki_records(parse_records(batch_df, "record_json")),
            self._catalog,
            self._hot,
        )
        return joined_df.select(
            "row_no",
            "record_no",
            *map(movie_column, MOVIE_COLUMNS),
            is_suspect_match().alias("suspect")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return dedup_keep_first(df, ["row_no"], ["record_no"])

    def read(self) -> DataFrame:
        return drop_rows_where(self.table.read(), col("suspect")).drop("suspect")
