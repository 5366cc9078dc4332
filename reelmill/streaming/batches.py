"""File stream sources with bounded micro-batches, and ``foreachBatch`` helpers to process them."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelmill.plans.ratings.feed import bad_lines, good_ratings, parse_rating_files
from reelmill.sinks.folders import write_if_absent
from reelmill.sinks.merged_table import MergedTable
from reelmill.sources.tables import SCHEMAS
from reelmill.sources.text_files import file_lines

FILES_PER_BATCH = 1_000
# By default Spark ignores files more than a week older than the newest one, which often excludes backfills.
MAX_FILE_AGE = "3650000d"


def _build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under ``path``, regardless of file age, using a raw table's declared schema."""
    return (
        _build_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(path)
    )


def read_rating_csv_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
    strict: bool = False,
    verbatim: bool = False,
) -> DataFrame:
    """Stream ratings from the CSV files under ``path``, regardless of file age.

    Each row includes ``status`` and ``csv_text`` so that ``start_foreach_batch`` can quarantine invalid lines. In
    ``strict`` mode, only the four rating columns are returned and an invalid line fails the query.
    """
    parsed_df = parse_rating_files(
        file_lines(_build_file_stream_reader(spark, files_per_batch).text(path)),
        strict,
        verbatim,
    )
    return good_ratings(parsed_df) if strict else parsed_df


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    The query stops once all available data is processed, unless ``every`` sets a trigger interval such as
    ``1 minute``. After a restart, the last batch may be replayed with the same batch ID. Invalid lines in a CSV
    stream are routed to ``<checkpoint_dir>/quarantine`` instead of ``process_batch``.
    """

    def process_with_quarantine(batch_df: DataFrame, batch_id: int) -> None:
        write_if_absent(
            bad_lines(batch_df), f"{checkpoint_dir}/quarantine/batch={batch_id}"
        )
        process_batch(good_ratings(batch_df), batch_id)

    writer = stream_df.writeStream.foreachBatch(
        process_with_quarantine if "csv_text" in stream_df.columns else process_batch
    )
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


class StreamedTable(ABC):
    """Base class for a table in ``folder`` that is updated incrementally from a stream and versioned by batch ID."""

    # Merge key: rows with equal values in these columns are combined.
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = MergedTable(spark, f"{folder}/table", self.key, self.combine)

    @abstractmethod
    def contribution(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Transform a micro-batch into the rows to merge into the table."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce the union of existing and incoming rows to the table's rows."""

    def read(self) -> DataFrame:
        """Return the result as of the last merged batch."""
        return self.table.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch, skipping it if it was already merged."""
        if batch_id > self.table.version:
            self.table.merge(self.contribution(batch_df, batch_id), version=batch_id)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from this table's checkpoint."""
        return start_foreach_batch(
            stream_df, self.apply, f"{self.folder}/checkpoint", every
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Merge all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()
