"""Entry points for the machine learning jobs, each run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.data import FilmData
from reelmill.plans.learning.gaps import estimate_revenue, predict_genres
from reelmill.plans.learning.matching import match_without_ids
from reelmill.plans.learning.recommend import recommend
from reelmill.plans.learning.shapes import cluster_rating_distributions
from reelmill.plans.learning.splits import hold_out_latest
from reelmill.plans.learning.tastes import predict_ratings


def predict_held_out_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's latest rating with a prediction from a model trained on all other ratings."""
    train_df, test_df = hold_out_latest(FilmData(spark, data_dir).valid_ratings)
    return predict_ratings(train_df, test_df.select("user_id", "movie_id", "rating"))


def recommend_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten films for each active user, holding out that user's latest rating."""
    train_df, test_df = hold_out_latest(FilmData(spark, data_dir).valid_ratings)
    return recommend(train_df, test_df.select("user_id", "n_train"))


def cluster_rating_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movies with enough ratings into five clusters by rating distribution, from lowest to highest rated."""
    return cluster_rating_distributions(FilmData(spark, data_dir).valid_ratings)


def estimate_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for each film with a release date and budget, training on films before 2018."""
    return estimate_revenue(FilmData(spark, data_dir).films)


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary genre of each film with an overview, training on films before 2018."""
    return predict_genres(FilmData(spark, data_dir).films)


def learn_source_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a catalog row for each wiki page without an id match, and for the recent pages in the test set."""
    data = FilmData(spark, data_dir)
    return match_without_ids(data.wiki, data.catalog)
