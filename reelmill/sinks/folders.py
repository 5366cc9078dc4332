"""Atomic and partitioned writes of Parquet directories. This module never deletes files."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelmill import files

# Marks a fully written directory that is about to replace its target: ".ready-<name>" replaces "<name>".
_READY_PREFIX = ".ready-"


def commit_pending_replacements(spark: SparkSession, parent_dir: str) -> None:
    """Commit all pending subdirectory replacements, including interrupted ones. Old versions are kept but hidden."""
    for name in files.list_child_names(spark, parent_dir, hidden=True):
        if name.startswith(_READY_PREFIX):
            target_dir = f"{parent_dir}/{name.removeprefix(_READY_PREFIX)}"
            if files.exists(spark, target_dir):
                files.rename(spark, target_dir, f"{parent_dir}/_replaced-{uuid4().hex}")
            files.rename(spark, f"{parent_dir}/{name}", target_dir)


@contextmanager
def publishing(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Yield a hidden staging directory to write to, and rename it to ``path`` on success.

    A published directory is therefore always complete. Like Spark's streaming checkpoints, this requires a file
    system with atomic renames. ``replace`` takes several renames, so readers must call
    ``commit_pending_replacements`` first.
    """
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    parent_dir = parent_dir or "."
    staging_dir = f"{parent_dir}/_draft-{uuid4().hex}"
    yield staging_dir
    if not replace:
        files.rename(spark, staging_dir, path)
        return
    commit_pending_replacements(spark, parent_dir)
    files.rename(spark, staging_dir, f"{parent_dir}/{_READY_PREFIX}{name}")
    commit_pending_replacements(spark, parent_dir)


def write_if_absent(df: DataFrame, path: str) -> None:
    """Atomically write ``df`` as Parquet, skipping the write if ``path`` already exists."""
    if not files.exists(df.sparkSession, path):
        with publishing(df.sparkSession, path) as staging_dir:
            df.write.parquet(staging_dir)


def write_by_status(df: DataFrame, path: str, status_col: str) -> DataFrame:
    """Write ``df`` to a new directory in one pass, partitioned by ``status_col``, and read it back."""
    df.write.partitionBy(status_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` to a new directory, partitioned by a high-cardinality column.

    Rebalancing writes each small partition as one file and splits skewed partitions across many tasks.
    """
    df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(path)
