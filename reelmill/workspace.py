"""Materialization of intermediate results to shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelmill import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maps each checkpoint directory to this process's scratch subdirectory in it.
_run_folders: dict[str, str] = {}
# Maps each DataFrame returned by ``materialize`` to its storage path.
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Intermediate DataFrames materialized during the current ``materialize_job`` call, if any.
_job_steps: ContextVar[list[DataFrame]] = ContextVar("job_steps")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a single machine may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmill-"))
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _run_folders:
        _run_folders[checkpoint_dir] = files.make_temporary_folder(
            spark, checkpoint_dir, f"reelmill-{uuid4().hex}"
        )
    return _run_folders[checkpoint_dir]


def new_scratch_path(spark: SparkSession, label: str = "step") -> str:
    """Return a unique path under the checkpoint directory. Data written there is kept until the application exits."""
    return f"{_get_run_folder(spark)}/{label}-{uuid4().hex}"


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Parquet is used instead of ``checkpoint()`` because downstream reads benefit from column
    pruning, and Spark has accurate size statistics when choosing a join strategy.
    """
    path = new_scratch_path(rows.sparkSession)
    materialized_df = save(rows, path)
    _materialized[materialized_df] = path
    _job_steps.get([]).append(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized.pop(df, None):
            fs, hadoop_path = files.get_filesystem_and_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


def materialize_job(job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job, materialize its result, and release the intermediate DataFrames it materialized."""
    intermediate_dfs = []
    token = _job_steps.set(intermediate_dfs)
    try:
        df = job()
    finally:
        _job_steps.reset(token)
    result_df = materialize(df)
    release_materialized(*intermediate_dfs)
    return result_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute global aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get
