"""A quality classifier: a small set of interpretable rules over text statistics, trained on labelled documents."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from reelmill.llm.corpus import select_id_and_text
from reelmill.llm.lookups import join_lookup, materialize_with_count
from reelmill.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from reelmill.llm.sampling import sample_within_budget
from reelmill.llm.text_statistics import STATISTICS, text_statistics
from reelmill.workspace import materialize

THRESHOLD = 0.7
TRAINING_ROWS = 20_000


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> RuleEnsemble:
    """Train on at most ``training_rows`` documents that have a ``quality`` of 0 or 1 in ``labels``.

    Documents are sampled by a hash of their id, and only their statistics are collected to the driver. Other labels
    and null ids are ignored, rows are deduplicated, and a document with both labels counts once per label. With no
    low-quality examples, the model scores every text as 1. Use ``print(model)`` to inspect the rules.
    """
    texts_df = select_id_and_text(docs)
    valid_labels_df = labels.filter(col("quality").isin(0, 1)).selectExpr(
        "bigint(doc_id) AS doc_id", "int(quality) AS quality"
    )
    matched_labels_df = materialize(
        valid_labels_df.join(texts_df, "doc_id", "left_semi").distinct()
    )
    sampled_labels = materialize_with_count(
        sample_within_budget(matched_labels_df, ["doc_id"], lit(1), training_rows)
    )
    stats_df = join_lookup(texts_df, sampled_labels, ["doc_id"]).select(
        "doc_id", "quality", text_statistics().alias("statistics")
    )
    examples_df = stats_df.select("doc_id", "quality", "statistics.*").distinct()
    sample = (
        examples_df.orderBy(xxhash64("doc_id"), *examples_df.columns)
        .limit(training_rows)
        .toArrow()
    )
    features = np.rec.fromarrays(
        [sample[name].to_numpy() for name in STATISTICS], names=STATISTICS
    )
    return fit_rule_ensemble(
        np.asarray(features), sample["quality"].to_numpy().astype(np.float64)
    )


def predict_quality_score(model: RuleEnsemble, text: str | Column = "text") -> Column:
    """Return the probability that the full text is high quality. Null is scored as an empty string."""
    return model.probability(text_statistics(text))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring at least ``threshold``, unchanged. Each is scored from its own text, without a shuffle."""
    return docs.filter(predict_quality_score(model) >= threshold)
