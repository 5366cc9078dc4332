"""End-to-end tests for the pipeline and the corpus reports. The password in the test data is fake."""

import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from reelmill.llm import queries
from reelmill.llm.corpus import read_table
from reelmill.plans.statements import get_statement
from reelmill.workspace import materialize
from tests.llm.texts import documents, apply_random_edits, junk, prose
from tests.support import assert_matches_sql, assert_same_rows, create_df

CLEAN_ROWS = [
    (n, prose(n, 60 + n, language), language)
    for n, language in enumerate(["ka", "br"] * 80)
]
JUNK_ROWS = [(n, junk(n), "ka") for n in range(200, 260)]
NO_LANGUAGE_ROWS = [
    (300, None, "ka"),
    (301, "", None),
    (302, "1 2 3", "br"),
    (303, prose(0, 80, "el"), None),
]
DUPLICATE_ROWS = [
    (400, CLEAN_ROWS[0][1], "ka"),
    (401, apply_random_edits(CLEAN_ROWS[150][1], 0, 1), "ka"),
    CLEAN_ROWS[2],
]
UNUSUAL_ROWS = [
    (None, prose(500), None),
    (501, prose(501, 150).replace(" ", " password=kakikutato ", 1), "ka"),
]


def write_corpus(spark, corpus_dir, rows: list[tuple]) -> str:
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (row[0], int(row in CLEAN_ROWS))
        for row in rows
        if row in CLEAN_ROWS + JUNK_ROWS
    ]
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_filters_or_redacts_expected_rows(spark, tmp_path, ids_of):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_ROWS + JUNK_ROWS + NO_LANGUAGE_ROWS + DUPLICATE_ROWS + UNUSUAL_ROWS,
    )
    redacted = CLEAN_ROWS + [
        (doc_id, text.replace("=kakikutato", "=[REDACTED]"), lang)
        for doc_id, text, lang in UNUSUAL_ROWS
    ]
    expected = [
        CLEAN_ROWS + JUNK_ROWS + DUPLICATE_ROWS + UNUSUAL_ROWS,
        CLEAN_ROWS + DUPLICATE_ROWS + UNUSUAL_ROWS,
        CLEAN_ROWS + UNUSUAL_ROWS,
        redacted,
    ]
    docs_df = source_df = read_table(spark, corpus_dir, "documents")
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == source_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id", "text", "lang", "n_chars").collect(),
            [(*r, len(r[1])) for r in rows],
        )
    token_counts_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert_same_rows(
        token_counts_df.collect(),
        [(doc_id, len(ids_of(text)) + 1) for doc_id, text, _ in redacted],
    )


@pytest.mark.parametrize("rows", [CLEAN_ROWS[:2], []], ids=["two", "none"])
def test_cli_writes_packed_sequences(spark, tmp_path, ids_of, rows):
    corpus_pipeline.main(
        ["--data", write_corpus(spark, tmp_path, rows), "--output", f"{tmp_path}/out"]
    )
    ids_by_length_desc = sorted(
        ([*ids_of(text), 0] for _, text, _ in rows), key=len, reverse=True
    )
    output_rows = spark.read.parquet(f"{tmp_path}/out").collect()
    sequences = [np.frombuffer(row.token_ids, "<u4").tolist() for row in output_rows]
    assert sequences == ([sum(ids_by_length_desc, [])] if rows else [])


@pytest.fixture(scope="module")
def corpus(data_dir) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


def run_report(query, spark, data_dir: str) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().to_pandas().set_index("doc_id").sort_index()


def test_token_reports_match_tokenizers_library(spark, data_dir, corpus, ids_of):
    encoded_docs = [np.array(ids_of(text), "<u4").tobytes() for text in corpus.text]
    round_trip = run_report(queries.bpe_round_trip, spark, data_dir)
    assert list(round_trip.ids_sha256) == [
        sha256(id_bytes).hexdigest() for id_bytes in encoded_docs
    ]
    assert list(round_trip.decoded_sha256) == [
        sha256(text.encode()).hexdigest() for text in corpus.text
    ]

    token_index = run_report(queries.token_file_index, spark, data_dir)
    assert list(token_index.ids_crc32) == [
        zlib.crc32(id_bytes + bytes(4)) for id_bytes in encoded_docs
    ]
    assert list(token_index.start + token_index.n_tokens) == list(
        (round_trip.n_tokens + 1).cumsum()
    )

    chunks = run_report(queries.best_fit_packing, spark, data_dir)
    assert list(chunks.groupby("doc_id").length.sum()) == list(token_index.n_tokens)
    assert chunks.sequence_id.nunique() <= 1.005 * token_index.n_tokens.sum() / 2048 + 1


def test_classifiers_are_accurate_on_held_out_documents(spark, data_dir, corpus):
    checksums = np.array([zlib.crc32(str(doc_id).encode()) for doc_id in corpus.index])
    languages = run_report(queries.language_predictions, spark, data_dir)
    assert list(languages.held_out) == list(checksums % 5 == 0)
    assert (languages.lang_pred == corpus.lang)[languages.held_out].mean() >= 0.98
    assert languages.accepted.mean() >= 0.99

    scores = run_report(queries.quality_scores, spark, data_dir)
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    assert list(scores.held_out) == list(checksums % 4 == 2)
    held_out = labels.join(scores, "doc_id").query("held_out")
    assert (held_out.predicted == held_out.quality).mean() >= 0.97


def test_jaccard_join_matches_reference_sql(spark, data_dir):
    actual = queries.ngram_jaccard_join(spark, data_dir).toArrow()
    assert_matches_sql(actual, get_statement("near_duplicate_texts"), data_dir)


def test_shard_sizes_are_balanced(spark, data_dir, corpus):
    assignments = run_report(queries.balanced_shards, spark, data_dir)
    sizes = assignments.groupby("shard")["size"].sum()
    assert list(assignments.text_crc32) == [
        zlib.crc32(text.encode()) for text in corpus.text
    ]
    assert list(sizes.index) == list(range(40))
    assert (sizes - sizes.mean()).abs().max() <= assignments["size"].max()
