"""Build the catalog's current state and history from an update feed (``line_no``, ``exported_at``, ``csv_text``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, struct, when

from reelmill.functions.text import is_blank
from reelmill.operators.dedup import dedup_keep_first
from reelmill.operators.filters import is_outside_domain
from reelmill.operators.ordering import with_position
from reelmill.plans.catalog.cleaning import (
    FLAG_VALUES,
    has_invalid_value,
    typed_columns,
)
from reelmill.sinks.merged_table import MergedTable
from reelmill.sources.csv_files import parse_csv_records
from reelmill.sources.tables import CATALOG_COLUMNS
from reelmill.workspace import materialize

FILM_COLUMNS = (
    "id",
    *(name for name in CATALOG_COLUMNS if name not in ("id", "adult")),
)
# A change in any of these columns creates a new version in a film's history.
TRACKED_COLUMNS = ("adult", "title", "release_date", "runtime", "budget", "revenue")


def validate_feed(feed: DataFrame) -> DataFrame:
    """Parse feed records into raw columns. Invalid records get a ``reason`` and keep their ``csv_text``."""
    reason = (
        when(col("malformed"), "malformed")
        .when(col("exported_at").isNull(), "no_export_time")
        .when(is_blank(col("id")), "no_id")
        .when(is_outside_domain(col("adult"), FLAG_VALUES), "bad_flag")
        .when(has_invalid_value(), "bad_value")
    )
    validated = parse_csv_records(feed, "csv_text", CATALOG_COLUMNS).withColumn(
        "reason", reason
    )
    return validated.withColumn(
        "csv_text", when(col("reason").isNotNull(), col("csv_text"))
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation in their original form, with the rejection reason."""
    return validated.filter(col("reason").isNotNull()).select(
        "line_no", "exported_at", "csv_text", "reason"
    )


def parse_feed_entries(validated: DataFrame) -> DataFrame:
    """Cast valid records to typed entries, with ``updated_at`` and ``line_no`` as their ordering columns."""
    typed = validated.filter(col("reason").isNull()).withColumns(typed_columns())
    return typed.select(
        *FILM_COLUMNS, "adult", col("exported_at").alias("updated_at"), "line_no"
    )


def build_initial_entries(films: DataFrame) -> DataFrame:
    """Convert the cleaned catalog to baseline entries that any feed record supersedes."""
    return films.select(
        *FILM_COLUMNS,
        lit(False).alias("adult"),
        lit(None).cast("timestamp_ntz").alias("updated_at"),
        lit(None).cast("bigint").alias("line_no"),
    )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return dedup_keep_first(
        entries, ["id"], [desc_nulls_last("updated_at"), desc("line_no")]
    )


class CatalogTable:
    """The persisted catalog, holding the latest entry for each film.

    A film reclassified as adult is kept as a tombstone, so a late-arriving older record cannot restore it.
    Updates are therefore idempotent and can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.entries = MergedTable(
            spark, f"{path}/entries", ["id"], _get_latest_entries
        )
        self.quarantine = MergedTable(
            spark, f"{path}/quarantine", ["line_no"], lambda records: records.distinct()
        )

    def start(self, films: DataFrame) -> None:
        """Load the cleaned catalog, unless the table is already initialized."""
        self.entries.merge(build_initial_entries(films), version=0)

    def apply(self, feed: DataFrame) -> DataFrame:
        """Upsert valid records and quarantine invalid ones. Return the ``id`` of each affected film."""
        validated = materialize(validate_feed(feed))
        self.quarantine.merge(get_rejected_records(validated))
        entries = parse_feed_entries(validated)
        self.entries.merge(entries)
        return entries.select("id").distinct()

    def read(self) -> DataFrame:
        return (
            self.entries.read()
            .filter(~col("adult"))
            .select(*FILM_COLUMNS, "updated_at")
        )


def build_version_history(films: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each film's tracked columns, with ``valid_from`` and ``valid_to``.

    Adjacent entries are found with a self-join on position instead of a lag/lead window, which would
    sort all of a film's entries in a single task.
    """
    entries = build_initial_entries(films).union(
        parse_feed_entries(validate_feed(feed))
    )
    deduplicated = dedup_keep_first(entries, ["id", "updated_at"], [desc("line_no")])
    states = deduplicated.select(
        "id",
        col("updated_at").alias("valid_from"),
        struct(*TRACKED_COLUMNS).alias("state"),
    )

    def with_adjacent_value(
        df: DataFrame, offset: int, input_col: str, output_col: str
    ) -> DataFrame:
        numbered = with_position(df, ["valid_from"], by=["id"])
        shifted = numbered.select(
            "id",
            (col("position") - offset).alias("position"),
            col(input_col).alias(output_col),
        )
        return numbered.join(shifted, ["id", "position"], "left")

    changes = with_adjacent_value(states, -1, "state", "before").filter(
        ~col("state").eqNullSafe(col("before"))
    )
    versions = with_adjacent_value(
        changes.select(*states.columns), 1, "valid_from", "valid_to"
    )
    version_no = (col("position") + 1).cast("int").alias("version_no")
    return versions.select("id", version_no, "valid_from", "valid_to", "state.*")
