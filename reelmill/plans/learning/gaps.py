"""Impute missing revenues and genres in the catalog."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    upper,
    when,
)

from reelmill.plans.catalog.lists import listed_names
from reelmill.plans.learning.splits import split_by_release
from reelmill.workspace import materialize, materialize_with_metrics

# Estimates are clamped between one dollar and about ten trillion.
MAX_LOG_REVENUE = 30.0
# Feature hashing keeps the genre model at a fixed size without dropping any words.
NUM_TEXT_FEATURES = 2**18


def _revenue_features() -> Column:
    """Build a film's features, mostly log-scaled. Each null numeric value becomes 0 and sets a missing indicator."""
    numeric_features = [
        log("budget"),
        log("popularity"),
        log1p("vote_count"),
        when(col("vote_average").between(0, 10), col("vote_average")),
        log("runtime"),
    ]
    flags = [feature.isNull() for feature in numeric_features] + [
        col("belongs_to_collection").isNotNull(),
        col("video"),
    ]
    return array(
        *(coalesce(feature, lit(0.0)) for feature in numeric_features),
        *(flag.cast("double") for flag in flags)
    )


def estimate_revenue(films_df: DataFrame) -> DataFrame:
    """Predict revenue for films with a release date and budget, using ridge regression on log(revenue / budget)."""
    eligible_df = films_df.filter((col("budget") > 0) & col("release_date").isNotNull())
    labelled_df = eligible_df.withColumn(
        "revenue", when(col("revenue") > 0, col("revenue"))
    )
    is_train = col("split") == "train"
    examples_df, metrics = materialize_with_metrics(
        labelled_df.select(
            "id",
            split_by_release(col("revenue").isNotNull()).alias("split"),
            "budget",
            "revenue",
            _revenue_features().alias("figures"),
        ),
        n_train=count_if(is_train),
    )
    log_return = log("revenue") - log("budget")
    examples_df = examples_df.withColumns(
        {"features": array_to_vector("figures"), "label": log_return}
    )
    if metrics["n_train"]:
        model = LinearRegression(regParam=0.01, solver="normal").fit(
            examples_df.filter(is_train)
        )
        scored_df = model.transform(examples_df)
    else:
        scored_df = examples_df.withColumn("prediction", lit(0.0))
    log_revenue = least(
        greatest(log("budget") + col("prediction"), lit(0.0)), lit(MAX_LOG_REVENUE)
    )
    return scored_df.select(
        "id", "split", "budget", "revenue", exp(log_revenue).alias("predicted")
    )


def predict_genres(films_df: DataFrame) -> DataFrame:
    """Predict the primary genre of each film with an overview from the full overview text.

    Uses complement naive Bayes, which handles class imbalance well. Tokens are TF-IDF weighted, and
    vectors are normalized so that a very long overview does not dominate its genre.
    """
    with_overview_df = films_df.filter(col("overview").isNotNull()).withColumn(
        "genre", get(listed_names("genres"), 0)
    )
    # Uppercasing first also case-folds equivalents such as "ß" and "SS".
    tokens = F.split(lower(upper("overview")), r"[^\p{L}\p{M}\p{N}]+")
    split = split_by_release(col("genre").isNotNull())
    examples_df = materialize(
        with_overview_df.select(
            "id", split.alias("split"), "genre", tokens.alias("words")
        )
    )
    train_df = examples_df.filter(col("split") == "train")
    if train_df.isEmpty():
        return examples_df.drop("words").withColumn(
            "predicted", lit(None).cast("string")
        )
    genre_indexer = StringIndexer(inputCol="genre", outputCol="label").fit(train_df)
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=NUM_TEXT_FEATURES),
        IDF(inputCol="counts", outputCol="weights", minDocFreq=1),
        Normalizer(inputCol="weights", outputCol="features"),
        NaiveBayes(modelType="complement", smoothing=0.01),
    ]
    scored_df = (
        Pipeline(stages=stages)
        .fit(genre_indexer.transform(train_df))
        .transform(examples_df)
    )
    predicted = lit(genre_indexer.labels)[col("prediction").cast("int")]
    return scored_df.select("id", "split", "genre", predicted.alias("predicted"))
