"""Language identification with one Kneser-Ney character model per language, and calibrated rejection.

Each text is assigned the language whose model gives the lowest cross-entropy per symbol. Rejection uses the best
model for each passage, so a quotation in another known language does not cause a text to be rejected.

Rejection thresholds are calibrated on held-out documents. To be rejected, a text's cross-entropy must both exceed
that of nearly all texts in the language (with extra tolerance for short texts) and be more than halfway from the
language's median to that of its closest negative class. The negative classes are the other languages and the
language's own texts reversed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from reelmill.llm.arrays import matrix_to_binary_array, flatten_bytes
from reelmill.llm.corpus import sanitize_text
from reelmill.llm.executors import Columns, map_batches, map_column, map_partitions
from reelmill.llm.kneser_ney import CharacterModel, NgramBatch, compute_cross_entropies
from reelmill.llm.sampling import sample_within_budget
from reelmill.workspace import materialize, release_materialized

UNDETERMINED = "und"
TRAINING_BYTES = 16_000_000
# Per-document overhead counted against the training budget, which also caps the number of sampled documents.
DOCUMENT_BYTES = 100

CALIBRATION_FOLDS = 5
# Rejection is disabled for languages with fewer held-out documents than this.
MIN_CALIBRATION_DOCS = 5
# Cross-entropy variance is dominated by sampling noise below this many symbols, and by topic above it.
VARIANCE_FLOOR_LENGTH = 400
TEMPERATURES = 2 ** np.arange(0, 10, 0.5)


def _entropy_std_scale(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 / lengths + 1 / VARIANCE_FLOOR_LENGTH)


def _log2_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    logits = -entropies * lengths[:, None] / temperature
    return logits - np.logaddexp2.reduce(logits, axis=1, keepdims=True)


@dataclass(frozen=True)
class Calibration:
    """Each language's median cross-entropy (``usual``) and the ``margin`` above it that is always accepted.

    ``tolerance`` widens the margin for short texts, and ``temperature`` softens the posterior over languages.
    """

    usual: dict[str, float]
    margin: dict[str, float]
    tolerance: float = 0.0
    temperature: float = 1.0

    def limits(self, languages: list[str], lengths: np.ndarray) -> np.ndarray:
        """Return the maximum accepted cross-entropy for texts of the given languages and lengths."""
        medians = np.array([self.usual.get(language, np.inf) for language in languages])
        margins = np.array([self.margin.get(language, 0.0) for language in languages])
        return medians + np.maximum(
            margins, self.tolerance * _entropy_std_scale(lengths)
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    models: dict[str, CharacterModel]
    calibration: Calibration

    def _judge(self, batch: pa.Array) -> Columns:
        texts = batch.to_pylist()
        if not self.models:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, False)]
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        entropies, piecewise, lengths = compute_cross_entropies(
            texts, list(self.models.values())
        )
        languages = np.array(list(self.models))[entropies.argmin(axis=1)]
        min_entropies = entropies.min(axis=1)
        accepted = has_letter & (
            piecewise <= self.calibration.limits(languages.tolist(), lengths)
        )
        scores = np.exp2(
            _log2_posteriors(entropies, lengths, self.calibration.temperature).max(
                axis=1
            )
        )
        predictions = np.where(has_letter, languages, UNDETERMINED)
        return (
            predictions,
            scores * has_letter,
            pa.array(min_entropies, mask=~has_letter),
            accepted,
        )

    def identify(self, text: str | Column = "text") -> Column:
        """Classify the full text, returning a struct of ``lang_pred``, ``score``, ``cross_entropy`` and ``accepted``.

        ``lang_pred`` is the closest known language even if the text is rejected, with ties broken by name.
        ``score`` is its posterior probability among the known languages. If the text is null or has no letters,
        or there are no models, the text is rejected as ``und`` with a score of 0 and a null cross-entropy.
        """
        schema = (
            "lang_pred string, score double, cross_entropy double, accepted boolean"
        )
        return map_column(sanitize_text(text), self._judge, schema)


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[Columns]:
    for batch in batches:
        for group in (
            pa.table(batch)
            .group_by(["lang", "unseen"])
            .aggregate([("text", "list")])
            .to_pylist()
        ):
            ngram_batch = NgramBatch(group["text_list"], order)
            n_all = ngram_batch.counts()
            yield pa.repeat(group["lang"], len(n_all)), matrix_to_binary_array(
                ngram_batch.grams
            ), n_all, n_all * (not group["unseen"])


def _estimate_models(counts: pa.Table, count_col: str) -> dict[str, CharacterModel]:
    counts = counts.filter(pc.field(count_col) > 0)
    models = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.field("lang") == language)
        ngrams = (
            flatten_bytes(language_counts["gram"])[0]
            .view(np.int32)
            .reshape(len(language_counts), -1)
        )
        models[language] = CharacterModel.estimate(
            ngrams, language_counts[count_col].to_numpy()
        )
    return models


def _calibrate(
    holdout_df: DataFrame,
    models: dict[str, CharacterModel],
    false_rejection_rate: float,
) -> Calibration:
    def score_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        labels = pc.index_in(batch["lang"], pa.array(models.keys()))
        entropies, _, lengths = compute_cross_entropies(texts, list(models.values()))
        reversed_entropies = compute_cross_entropies(
            [text[::-1] for text in texts], list(models.values())
        ).by_model
        return (
            labels,
            lengths,
            entropies.tolist(),
            reversed_entropies[np.arange(len(texts)), labels],
        )

    schema = "label int, length double, entropies array<double>, backwards double"
    scored_df = map_batches(
        holdout_df.filter(col("lang").isin(*models)), score_batch, schema
    ).filter("length > 1")
    if not (rows := sorted(scored_df.collect())):
        return Calibration({}, {})
    labels, lengths, entropies, reversed_entropies = map(np.array, zip(*rows))

    medians, margins, deviations = {}, {}, [0.0]
    for label, language in enumerate(models):
        is_correct = (labels == label) & (entropies.argmin(axis=1) == label)
        if is_correct.sum() >= MIN_CALIBRATION_DOCS:
            negatives = [
                reversed_entropies[is_correct],
                *(entropies[labels == other, label] for other in set(labels) - {label}),
            ]
            medians[language] = np.median(entropies[is_correct, label])
            margins[language] = (min(map(np.median, negatives)) - medians[language]) / 2
            deviations.extend(
                (entropies[is_correct, label] - medians[language])
                / _entropy_std_scale(lengths[is_correct])
            )

    def squared_error(temperature: float) -> float:
        return np.square(
            np.exp2(_log2_posteriors(entropies, lengths, temperature))
            - np.eye(len(models))[labels]
        ).sum()

    tolerance = np.quantile(deviations, 1 - false_rejection_rate, method="higher")
    return Calibration(
        medians, margins, tolerance, min(TEMPERATURES, key=squared_error)
    )


def train_language_identifier(
    docs: DataFrame,
    order: int = 5,
    training_bytes: int = TRAINING_BYTES,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Train a language identifier on the documents that have both ``text`` and ``lang``.

    Whole documents are sampled by hash, about ``training_bytes`` in total, split evenly across languages. This
    bounds the size of the models, which every executor holds in memory. Texts are deduplicated. Thresholds are
    calibrated to reject at most about ``false_rejection_rate`` of the texts in a known language.
    """
    labelled_df = docs.select(
        "doc_id", col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna(subset=["lang"])
    bytes_per_lang = training_bytes // max(
        labelled_df.select("lang").distinct().count(), 1
    )
    sampled_df = sample_within_budget(
        labelled_df,
        ["doc_id", "text"],
        octet_length("text") + DOCUMENT_BYTES,
        bytes_per_lang,
        per="lang",
    )
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    deduped_df = materialize(
        sampled_df.select("lang", "text").distinct().withColumn("unseen", is_holdout)
    )

    schema = "lang string, gram binary, n_all bigint, n_seen bigint"
    grouped = map_partitions(
        deduped_df, partial(_count_ngrams, order=order), schema
    ).groupBy("lang", "gram")
    counts = grouped.agg(
        F.sum("n_all").alias("n_all"), F.sum("n_seen").alias("n_seen")
    ).toArrow()
    calibration = _calibrate(
        deduped_df.filter("unseen"),
        _estimate_models(counts, "n_seen"),
        false_rejection_rate,
    )
    release_materialized(deduped_df)
    return LanguageIdentifier(_estimate_models(counts, "n_all"), calibration)


def filter_known_languages(
    docs: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return the accepted rows unchanged. Each row is classified from its own text, so no shuffle is needed."""
    return docs.filter(identifier.identify()["accepted"])
