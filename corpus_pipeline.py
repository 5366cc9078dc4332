"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve the
input schema. Each stage's output is materialized as Parquet in the shared directory, so losing an executor only
recomputes tasks of the current stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm.corpus import read_table
from reelmill.llm.jaccard_join import drop_near_duplicates
from reelmill.llm.language_id import filter_known_languages, train_language_identifier
from reelmill.llm.packing import assemble_sequences, assign_slots, tokenize_into_chunks
from reelmill.llm.quality import filter_by_quality, train_quality_model
from reelmill.llm.queries import is_language_holdout, is_quality_holdout
from reelmill.llm.secret_scan import redact_secrets
from reelmill.session import build_session
from reelmill.workspace import materialize_job, release_materialized


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or match no language in ``lang``. Rows with null ``lang`` may pass."""
    return filter_known_languages(
        docs, train_language_identifier(docs.filter(~is_language_holdout()))
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts rejected by a model trained on the ``labels`` table. With no low-quality examples, keep all rows."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_quality_holdout())
    return filter_by_quality(docs, train_quality_model(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate texts, keeping the lowest id per group. Blank texts are kept."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. Rows with null text or no credentials pass through unchanged."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else ""
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into chunks and pack them into 2048-token sequences. Null or empty text yields only the EOS id."""
    return assign_slots(tokenize_into_chunks(docs))


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks. Empty input yields no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize_job(partial(stage, spark, docs, sf_dir))
        release_materialized(docs)
        docs = result
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the sequences"
    )
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
