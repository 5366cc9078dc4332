"""Report queries that run the corpus operators with production settings on the tables in a data directory.

Token ids and texts are reported as digests, so two runs can be compared without storing their full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from reelmill.llm import bpe, quality, secret_scan
from reelmill.llm.corpus import in_fold, read_table, table_path
from reelmill.llm.embedding_dedup import embedding_components
from reelmill.llm.jaccard_join import find_jaccard_clusters
from reelmill.llm.language_id import train_language_identifier
from reelmill.llm.packing import assign_slots, tokenize_into_chunks
from reelmill.llm.resharding import Shards, document_size, reshard
from reelmill.llm.token_files import write_token_files
from reelmill.llm.tokens import ID_TYPE
from reelmill.workspace import new_scratch_path


def is_language_holdout() -> Column:
    """Return a predicate for the 20% of documents held out from language identification training."""
    return in_fold(0, 5)


def is_quality_holdout() -> Column:
    """Return a predicate for the 25% of documents held out from quality model training."""
    return in_fold(2, 4)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (length("token_ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and edges to same-label vectors with cosine similarity >= 0.98."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the packed 2048-token sequences, with a checksum in place of its token ids."""
    chunks = tokenize_into_chunks(read_table(spark, data_dir, "documents"))
    return assign_slots(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, using Jaccard similarity >= 0.8 on five-word shingles."""
    return find_jaccard_clusters(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, from a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = quality.train_quality_model(docs, labels.filter(~is_quality_holdout()))
    score = quality.predict_quality_score(model).alias("score")
    scored_df = docs.select("doc_id", is_quality_holdout().alias("held_out"), score)
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files to ``output_dir``, then read back each document's offset, token count and checksum."""
    token_files = write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir or new_scratch_path(spark, "tokens"),
    )
    return token_files.read(spark).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and accepted flag, from models trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    prediction = train_language_identifier(
        docs.filter(~is_language_holdout())
    ).identify()
    predictions_df = docs.select(
        "doc_id", is_language_holdout().alias("held_out"), prediction.alias("decision")
    )
    return predictions_df.select("doc_id", "held_out", "decision.*")


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 40,
) -> DataFrame:
    """Reshard the table into shards of equal byte size in ``output_dir`` and return each document's shard and slot."""
    old_layout = Shards.adopt(spark, table_path(data_dir, "documents"))
    new_layout = reshard(
        spark,
        old_layout,
        old_layout.equal_capacities(n_shards),
        output_dir or new_scratch_path(spark, "shards"),
    )
    return new_layout.read(spark).select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of strong detector matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    strong_kinds = [detector.kind for detector in secret_scan.STRONG_DETECTORS]
    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
