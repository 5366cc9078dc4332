"""Tests that physical plans scale to large tables, plus checkpointing and CLI tests."""

import re
from types import SimpleNamespace

import pytest

from reelmill import files
from reelmill.cli import main
from reelmill.plans.data import FilmData
from reelmill.plans.movies.queries import title_mismatches
from reelmill.plans.registry import discover_queries
from reelmill.workspace import (
    materialize,
    materialize_job,
    release_materialized,
    get_checkpoint_dir,
)
from tests.support import get_query_plan


def test_pages_are_partially_deduplicated_before_single_shuffle(spark, data_dir):
    plan = get_query_plan(FilmData(spark, data_dir).wiki)
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_narrow_report_prunes_unused_columns(spark, data_dir):
    plan = get_query_plan(title_mismatches(spark, data_dir))
    assert not re.search("overview|Starring|illi", plan)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_materialized_files(spark, odd_dir):
    materialized_df = materialize(spark.range(3))
    source_df = FilmData(spark, odd_dir).raw("ratings")
    paths = [materialized_df.inputFiles()[0], source_df.inputFiles()[0]]
    release_materialized(materialized_df, source_df)
    assert [files.exists(spark, path) for path in paths] == [False, True]


def test_materialize_job_deletes_intermediate_files(spark):
    intermediate_paths = []

    def job():
        intermediate_df = materialize(spark.range(3))
        intermediate_paths.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert materialize_job(job).count() == 3
    assert not any(files.exists(spark, path) for path in intermediate_paths)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    main(
        ["query", "rating_histogram", "--data", odd_dir, "--output", f"{tmp_path}/out"]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 10


def test_cli_writes_to_store_path_and_rejects_unsupported_options(
    spark, odd_dir, tmp_path
):
    main(
        [
            "query",
            "clean_catalog",
            "--data",
            odd_dir,
            "--store",
            f"{tmp_path}/quarantine",
        ]
    )
    assert "reason" in spark.read.parquet(f"{tmp_path}/quarantine").columns
    with pytest.raises(SystemExit, match="no strict option"):
        main(["query", "rating_histogram", "--data", odd_dir, "--strict"])
