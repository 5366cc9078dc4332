"""Command-line interface. Run ``python -m reelmill --help`` for usage."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelmill.plans.data import FilmData
from reelmill.plans.loading.job import load_film_database
from reelmill.plans.loading.tables import RATINGS_TABLE, ROWS_PER_COMMIT, index_ratings
from reelmill.plans.loading.update import IncrementalDatabase
from reelmill.plans.registry import discover_queries
from reelmill.session import build_session
from reelmill.sinks.database import Database, ParquetDatabase
from reelmill.sinks.jdbc import JdbcDatabase
from reelmill.streaming.batches import (
    FILES_PER_BATCH,
    StreamedTable,
    read_parquet_stream,
    read_rating_csv_stream,
)
from reelmill.streaming.loading import start_incremental_load
from reelmill.streaming.movies import StreamedMovies
from reelmill.streaming.ratings import (
    DailyRatings,
    GenreActivity,
    RatingCounts,
    RatingSessions,
)

RATING_TABLES = {
    "counts": RatingCounts,
    "daily": DailyRatings,
    "sessions": RatingSessions,
}
CATALOG_TABLES = ("genres", "movies")


def _create_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    if args.warehouse:
        return ParquetDatabase(spark, args.warehouse)
    properties = dict(setting.split("=", 1) for setting in args.jdbc_property)
    if args.password_env:
        properties["password"] = os.environ[args.password_env]
    return JdbcDatabase(
        spark, args.jdbc_url, properties, args.batch_rows, args.connections
    )


def _run_list(args: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:28}{query.__doc__.splitlines()[0]}"
            for name, query in discover_queries().items()
        )
    )


def _run_query(args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    options = {
        name: value
        for name, value in (("output_dir", args.store), ("strict", args.strict))
        if value
    }
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{args.name} has no {' or '.join(sorted(unsupported))} option"
        )
    result = query(build_session(args.master), args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _run_load(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    option_names = (
        "quarantine_dir",
        "rows_per_commit",
        "verbatim",
        "strict",
        "all_days",
        "store_counts",
    )
    database = _create_database(spark, args)
    options = {name: getattr(args, name) for name in option_names}
    load_film_database(
        spark, args.wiki, args.catalog, args.ratings, database, **options
    )
    if args.index_ratings:
        index_ratings(database)


def _run_update(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    incremental_db = IncrementalDatabase(
        spark, _create_database(spark, args), args.state
    )
    if args.data:
        data = FilmData(spark, args.data)
        incremental_db.start(data.wiki, data.films, data.raw("ratings"))
    incremental_db.apply(args.catalog, args.ratings, args.rows_per_commit)


def _run_load_ratings(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    stream = read_rating_csv_stream(spark, args.input, args.files_per_batch)
    start_incremental_load(
        stream, _create_database(spark, args), RATINGS_TABLE, args.state, args.every
    ).awaitTermination()


def _create_streamed_table(
    spark: SparkSession, args: argparse.Namespace
) -> StreamedTable:
    if args.table in RATING_TABLES:
        return RATING_TABLES[args.table](spark, args.state)
    if not args.data:
        raise SystemExit(f"Following {args.table} needs --data, for the catalog")
    data = FilmData(spark, args.data)
    if args.table == "genres":
        return GenreActivity(spark, args.state, data.genres)
    return StreamedMovies(spark, args.state, data.catalog)


def _run_follow(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    if args.table == "movies":
        stream = read_parquet_stream(
            spark, args.input, "wiki_records", args.files_per_batch
        )
    elif args.format == "csv":
        stream = read_rating_csv_stream(spark, args.input, args.files_per_batch)
    else:
        stream = read_parquet_stream(spark, args.input, "ratings", args.files_per_batch)
    _create_streamed_table(spark, args).start(stream, args.every).awaitTermination()


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--jdbc-url", help="load into this relational database")
    target.add_argument("--warehouse", help="load into Parquet tables in this folder")
    parser.add_argument(
        "--jdbc-property", action="append", default=[], metavar="NAME=VALUE"
    )
    parser.add_argument(
        "--password-env",
        metavar="NAME",
        help="the environment variable that holds the password",
    )
    parser.add_argument(
        "--batch-rows", type=int, default=10_000, help="rows per JDBC batch"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="JDBC connections at a time"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="the folder in which files arrive"
    )
    parser.add_argument(
        "--state", required=True, help="the folder from which a restart carries on"
    )
    parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    parser.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute', rather than catch up and stop",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmill", description="Clean, reconcile and load film data with Spark."
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the queries").set_defaults(run=_run_list)

    query = subparsers.add_parser(
        "query", help="run a query on a folder of raw Parquet tables"
    )
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="the folder of raw tables")
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder, rather than show its start",
    )
    query.add_argument(
        "--store",
        help="keep the table or quarantine that the query stores in this folder",
    )
    query.add_argument(
        "--strict",
        action="store_true",
        help="stop at any value that cannot be converted",
    )
    query.set_defaults(run=_run_query)

    load = subparsers.add_parser(
        "load",
        help="clean the wiki, catalog and rating files and load them into a database",
    )
    for source in ("wiki", "catalog", "ratings"):
        load.add_argument(
            f"--{source}",
            required=True,
            help=f"the {source} file, folder or glob pattern",
        )
    load.add_argument(
        "--strict",
        action="store_true",
        help="stop at any value that cannot be converted",
    )
    load.add_argument(
        "--all-days",
        action="store_true",
        help="read dates on the first nine days of a month in full",
    )
    load.add_argument(
        "--store-counts",
        action="store_true",
        help="also store the movies with their rating counts",
    )
    load.add_argument(
        "--quarantine-dir",
        help="set broken wiki and rating lines aside here, rather than stop at them",
    )
    load.add_argument(
        "--verbatim",
        action="store_true",
        help="the files are exact exports: NA and NaN are not null",
    )
    load.add_argument(
        "--index-ratings",
        action="store_true",
        help="index the ratings by time, for parallel reads",
    )
    load.add_argument("--rows-per-commit", type=int, default=ROWS_PER_COMMIT)
    _add_database_options(load)
    load.set_defaults(run=_run_load)

    update = subparsers.add_parser(
        "update", help="apply later catalog and rating deliveries to a database"
    )
    update.add_argument(
        "--state",
        required=True,
        help="the folder of the catalog's entries and the quarantines",
    )
    update.add_argument(
        "--data", help="the folder of raw tables to start from, on the first run"
    )
    update.add_argument("--catalog", help="Parquet files of delivered catalog records")
    update.add_argument("--ratings", help="CSV files of delivered ratings")
    update.add_argument("--rows-per-commit", type=int, default=ROWS_PER_COMMIT)
    _add_database_options(update)
    update.set_defaults(run=_run_update)

    load_ratings = subparsers.add_parser(
        "load-ratings", help="append arriving rating CSV files to a database"
    )
    _add_stream_options(load_ratings)
    _add_database_options(load_ratings)
    load_ratings.set_defaults(run=_run_load_ratings)

    follow = subparsers.add_parser(
        "follow", help="keep a table in step with arriving files"
    )
    follow.add_argument("table", choices=[*RATING_TABLES, *CATALOG_TABLES])
    follow.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="of arriving rating files",
    )
    follow.add_argument(
        "--data", help="the folder of raw tables, for the tables that need the catalog"
    )
    _add_stream_options(follow)
    follow.set_defaults(run=_run_follow)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    args.run(args)
