"""Test the quality classifier: text statistics, lasso fitting, compiled rules and predictions on unseen texts."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from reelmill.llm.quality import (
    filter_by_quality,
    predict_quality_score,
    train_quality_model,
)
from reelmill.llm.rule_ensemble import (
    evaluate_rule,
    fit_rule_ensemble,
    fit_lasso_logistic,
)
from reelmill.llm.sampling import sample_within_budget
from reelmill.llm.text_statistics import text_statistics
from tests.llm.texts import EDGE_CASE_ROWS, documents, junk, prose
from tests.support import apply_column_function, create_df, get_query_plan

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_examples(doc_ids: range) -> list[tuple]:
    return [(n, (prose if n % 5 else junk)(n, 30 + n % 150)) for n in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 > 0)) for n in range(100, 700)] * 2 + [
        (None, 0),
        (9, None),
        (12, 7),
        (5000, 0),
    ]
    docs_df = documents(spark, make_examples(range(100, 700)) + EDGE_CASE_ROWS)
    return train_quality_model(
        docs_df, create_df(spark, labels, LABEL_SCHEMA), training_rows=400
    )


def test_text_statistics_match_manual_calculation(spark):
    stats, empty_stats, null_stats = apply_column_function(
        spark, text_statistics, ["Go go on.\n\nGo go on.\n$$ 1234", "", None]
    )
    assert set(empty_stats) == set(null_stats) == {0}
    assert stats[:6] == pytest.approx((28, 12 / 28, 2 / 12, 4 / 28, 2 / 28, 2 / 28))
    assert stats[6:14] == pytest.approx(
        (8, 20 / 8, 6 / 8, 2 / 8, 4 / 8, 4 / 8, 2 / 7, 2 / 7)
    )
    assert stats[14:] == pytest.approx((3, 25 / 3, 1 / 3, 2 / 3))


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(0)
    rule_matrix = rng.random((40, 3000)) < 0.3
    labels = (
        rng.logistic(size=3000) < 2.0 * rule_matrix[0] - 3.0 * rule_matrix[1] + 0.5
    ).astype(float)
    coefficients = fit_lasso_logistic(rule_matrix, labels, penalty=0.015)
    residuals = (
        1 / (1 + np.exp(-coefficients[0] - coefficients[1:] @ rule_matrix)) - labels
    )
    gradient = rule_matrix @ residuals / 3000
    assert np.flatnonzero(coefficients[1:]).tolist() == [0, 1]
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, -0.015, 0.015], abs=1e-4
    )
    assert np.abs(gradient[2:]).max() <= 0.015


def test_rule_ensemble_learns_conjunction_and_compiles_to_column(spark):
    values = np.random.default_rng(0).random((1500, 3))
    features = np.asarray(np.rec.fromarrays(values.T, names="x,y,z"))
    labels = ((values[:, 0] > 0.4) & (values[:, 1] < 0.5)).astype(float)
    ensemble = fit_rule_ensemble(features[:1000], labels[:1000])
    log_odds = ensemble.intercept + sum(
        weight * evaluate_rule(rule, features)
        for rule, weight in ensemble.weights.items()
    )
    scores_df = create_df(
        spark, values.tolist(), "x double, y double, z double"
    ).select(ensemble.probability(struct(*"xyz")))
    assert [row[0] for row in scores_df.collect()] == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )
    assert np.mean((log_odds > 0)[1000:] == labels[1000:]) >= 0.98
    assert len(ensemble.weights) <= 12 and " and " in str(ensemble)


def test_filters_unseen_low_quality_documents_in_single_pass(spark, model):
    filtered_df = filter_by_quality(
        documents(spark, make_examples(range(1000, 1200))), model
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(1000, 1200) if n % 5
    ]
    assert (
        "Exchange" not in get_query_plan(filtered_df)
        and get_query_plan(filtered_df).count("apply(") == 1
    )


def test_scores_edge_case_rows(spark, model):
    scores = (
        documents(spark, EDGE_CASE_ROWS)
        .select("doc_id", predict_quality_score(model))
        .collect()
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[7] == dict(scores)[-3]


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0), ([(1, 0), (1, 1)], 0.5)],
)
def test_degenerate_labels_produce_constant_model(spark, labels, score):
    docs_df = documents(spark, [(1, "kato")])
    constant_model = train_quality_model(
        docs_df, create_df(spark, labels, LABEL_SCHEMA)
    )
    assert docs_df.select(predict_quality_score(constant_model)).first()[
        0
    ] == pytest.approx(score)


def test_sampling_applies_budget_per_stratum(spark):
    df = spark.range(30_000).withColumn("kind", col("id") < 100)
    sample_counts = dict(
        sample_within_budget(df, ["id"], lit(2), 2_000, per="kind")
        .groupBy("kind")
        .count()
        .collect()
    )
    assert sample_counts[True] == 100 and 1_000 <= sample_counts[False] <= 1_050
