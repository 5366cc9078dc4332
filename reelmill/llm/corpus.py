"""Corpus table access and the conventions shared by all operators.

Documents have a bigint ``doc_id`` and a ``text`` column. Operators read only the columns they reference, so other
columns may have any name and type.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(text: str | Column = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``. Uses CRC32 so any tool can reproduce it; null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
