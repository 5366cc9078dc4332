"""Test the models against simple baselines on held-out data."""

import numpy as np
import pandas as pd
import pytest

from reelmill.plans.learning import queries, tastes
from reelmill.plans.learning.gaps import predict_genres
from reelmill.plans.learning.recommend import recommend
from reelmill.plans.learning.shapes import cluster_rating_distributions
from reelmill.plans.statements import inline_dependencies, get_statement
from reelmill.sources.tables import SCHEMAS
from tests.odd_tables import (
    make_catalog_fields,
    genres,
    add_row_numbers,
    page,
    write_tables,
)
from tests.support import create_df, run_sql, run_concurrently

MODELS = [
    "recommend_films",
    "predict_held_out_ratings",
    "learn_source_matches",
    "cluster_rating_shapes",
    "estimate_missing_revenue",
    "predict_missing_genres",
]

SPLIT_RATINGS = inline_dependencies("""
-- uses: current_ratings
SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
          AND row_number() OVER (PARTITION BY user_id ORDER BY rated_epoch DESC, movie_id DESC) = 1 AS held_out
FROM current_ratings
""")


@pytest.fixture(scope="module")
def result(spark, data_dir):
    futures = run_concurrently(
        lambda name: getattr(queries, name)(spark, data_dir), MODELS
    )
    return lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def split(data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    ratings = run_sql(SPLIT_RATINGS, data_dir).to_pandas()
    return ratings[~ratings.held_out], ratings[ratings.held_out]


def table(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(get_statement(name), data_dir).to_pandas(date_as_object=False)


def compute_rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_models_handle_empty_tables(spark, empty_dir):
    futures = run_concurrently(
        lambda name: getattr(queries, name)(spark, empty_dir), MODELS
    )
    assert {
        name: future.result().num_rows for name, future in futures.items()
    } == dict.fromkeys(MODELS, 0)


def test_predicted_ratings_beat_movie_means(result, split):
    train, test = split
    predictions = result("predict_held_out_ratings")
    columns = ["user_id", "movie_id", "rating"]
    assert sorted(predictions[columns].itertuples(index=False)) == sorted(
        test[columns].itertuples(index=False)
    )
    assert predictions.predicted.between(0.5, 5).all()
    movie_means = predictions.movie_id.map(
        train.groupby("movie_id").rating.mean()
    ).fillna(train.rating.mean())
    assert compute_rmse(
        predictions.predicted - predictions.rating
    ) <= 0.9 * compute_rmse(movie_means - predictions.rating)


def test_recommendations_are_personalized_and_recall_held_out_films(result, split):
    train, test = split
    actual = result("recommend_films").sort_values("place")
    recommended = actual.groupby("user_id").movie_id.agg(list)
    rated = train.groupby("user_id").movie_id.agg(set)
    assert set(recommended.index) == set(test.user_id)
    assert actual.groupby("user_id").score.is_monotonic_decreasing.all()
    assert all(
        len(set(films) - rated[user]) == len(films) == 10
        for user, films in recommended.items()
    )

    films_by_popularity = list(
        train.groupby("movie_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = {
        user: [film for film in films_by_popularity if film not in films][:10]
        for user, films in rated[recommended.index].items()
    }
    held_out = list(zip(test.user_id, test.movie_id))
    hits, baseline_hits = (
        sum(film in top_films[user] for user, film in held_out)
        for top_films in (recommended, baseline)
    )
    assert hits >= 0.8 * baseline_hits
    assert (
        np.mean([recommended[user] != baseline[user] for user in recommended.index])
        > 0.5
    )


def test_recommends_films_liked_by_similar_users(spark):
    similar_user_ratings = [(user, film, 5.0) for user in range(4) for film in (1, 2)]
    popular_film_ratings = [(user, 3, 3.0) for user in range(10, 16)]
    target_user_ratings = [(50, 1, 5.0), (51, 1, 1.0)]
    train_df = create_df(
        spark,
        similar_user_ratings + popular_film_ratings + target_user_ratings,
        "user_id bigint, movie_id bigint, rating double",
    )
    recommendations_df = recommend(
        train_df, create_df(spark, [(50, 1), (51, 1)], "user_id bigint, n_train bigint")
    )
    assert sorted(row[:3] for row in recommendations_df.collect()) == [
        (50, 1, 2),
        (50, 2, 3),
        (51, 1, 3),
        (51, 2, 2),
    ]


def test_clusters_are_compact_and_ordered_by_mean_rating(result, data_dir):
    ratings = table("valid_ratings", data_dir)
    counts = pd.crosstab(ratings.movie_id, ratings.rating)
    counts = counts[counts.sum(axis=1) >= 20]
    actual = result("cluster_rating_shapes").set_index("movie_id").sort_index()
    assert actual.n_ratings.to_dict() == counts.sum(axis=1).to_dict()

    distributions = counts.div(counts.sum(axis=1), axis=0)
    centroids = distributions.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        distributions.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (centroids @ centroids.columns.to_numpy()).is_monotonic_increasing
    assert actual.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(actual)), actual.cluster]
    )
    assert np.mean(distances.argmin(axis=1) == actual.cluster) >= 0.95
    assert (
        np.square(actual.distance).sum()
        <= 0.6 * np.square(distributions - distributions.mean()).to_numpy().sum()
    )


@pytest.mark.parametrize("n_shapes", [1, 2, 4, 5])
def test_up_to_k_distinct_distributions_each_get_a_cluster(spark, n_shapes):
    rows = [(1, movie, 1.0 + min(movie, n_shapes - 1), 1) for movie in range(300)]
    actual = cluster_rating_distributions(
        create_df(spark, rows, SCHEMAS["ratings"]), min_ratings=1
    ).collect()
    assert {(row.movie_id, row.cluster, row.distance) for row in actual} == {
        (row[1], row[2] - 1, 0) for row in rows
    }


def test_estimated_revenue_beats_fixed_budget_multiple(result, data_dir):
    films = (
        table("catalog_films", data_dir)
        .query("budget > 0")
        .dropna(subset="release_date")
    )
    splits = np.where(
        films.revenue > 0,
        np.where(films.release_date >= "2018", "test", "train"),
        "missing",
    )
    predictions = result("estimate_missing_revenue")
    assert sorted(zip(predictions.id, predictions.split)) == sorted(
        zip(films.id, splits)
    )
    assert (np.isfinite(predictions.predicted) & (predictions.predicted > 0)).all()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    baseline_errors = (
        np.log(test.revenue / test.budget) - np.log(train.revenue / train.budget).mean()
    )
    assert compute_rmse(np.log(test.revenue / test.predicted)) <= 0.9 * compute_rmse(
        baseline_errors
    )


def test_predicted_genres_beat_majority_class(result):
    predictions = result("predict_missing_genres")
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert set(predictions.predicted) <= set(train.genre)
    assert (test.predicted == test.genre).mean() >= (
        test.genre == train.genre.mode()[0]
    ).mean() + 0.25


def test_genre_prediction_uses_full_overview_and_ignores_case(spark):
    rows = [
        (1, "a ghost", genres("Horror"), None),
        (2, "a joke", genres("Comedy", "Horror"), None),
        (3, "a gag", genres("Comedy"), None),
        (4, "a " * 30_000 + "GHOST", "[]", None),
    ]
    predictions_df = predict_genres(
        create_df(
            spark, rows, "id int, overview string, genres string, release_date date"
        )
    )
    assert predictions_df.where("id = 4").collect() == [(4, "missing", None, "Horror")]


def test_wiki_pages_are_matched_without_imdb_ids(result, data_dir):
    wiki = table("clean_wiki_records", data_dir)
    catalog = table("clean_catalog", data_dir)
    has_id_match = wiki.imdb_id.isin(catalog.imdb_id.dropna())
    matches = result("learn_source_matches")
    test = matches[matches.split == "test"]
    assert sorted(test.record_no) == sorted(
        wiki.record_no[has_id_match & (wiki.release_date >= "2018")]
    )
    assert sorted(matches.record_no[matches.split == "unmatched"]) == sorted(
        wiki.record_no[~has_id_match]
    )
    assert (matches.row_no.notna() == matches.confidence.between(0, 1)).all()

    predicted_ids = test.row_no.map(catalog.set_index("row_no").imdb_id)
    is_correct = predicted_ids == test.record_no.map(
        wiki.set_index("record_no").imdb_id
    )
    assert is_correct.mean() >= 0.8
    assert is_correct.sum() >= 0.9 * test.row_no.notna().sum()


def test_title_and_year_ties_are_broken_by_other_attributes(spark, tmp_path):
    labels = ["North", "South", "West"]
    list_columns = ("production_companies", "production_countries", "spoken_languages")
    catalog = [
        make_catalog_fields(
            n,
            title="Home",
            release_date=f"2010-0{n}-15",
            **dict.fromkeys(list_columns, genres(label)),
        )
        for n, label in enumerate(labels, start=1)
    ]
    pages = [
        page(8, title="Home", Released="2010", Country="South"),
        page(9, title="Home", Language="West"),
    ]
    input_dir = write_tables(
        tmp_path,
        film_catalog=add_row_numbers(catalog),
        wiki_records=add_row_numbers(pages),
    )
    matches_df = queries.learn_source_matches(spark, input_dir).select(
        "record_no", "row_no"
    )
    assert sorted(matches_df.collect()) == [(1, 4), (4, 7)]


def test_genre_prediction_keeps_rare_words_in_large_vocabulary(spark):
    common_words = " ".join(f"w{index}" for index in range(140_000))
    rows = [(n, common_words, genres("Comedy"), None) for n in (1, 2)]
    rows += [(3, "ghost", genres("Horror"), None), (4, "ghost", None, None)]
    predictions_df = predict_genres(
        create_df(
            spark, rows, "id int, overview string, genres string, release_date date"
        )
    )
    assert predictions_df.where("id = 4").first().predicted == "Horror"


def test_salted_hot_id_gets_single_factor_vector(spark, monkeypatch):
    monkeypatch.setattr(tastes, "RATINGS_PER_STAND_IN", 10)
    rows = [
        (user, movie, 2.0 + (user % 2 == movie % 2))
        for user in range(30)
        for movie in range(24)
    ]
    train_df = create_df(spark, rows, "user_id bigint, movie_id bigint, rating double")
    predictions = (
        tastes.predict_ratings(train_df, train_df, rank=2).toArrow().to_pandas()
    )
    rating_matrix = predictions.pivot(
        index="user_id", columns="movie_id", values="predicted"
    ).to_numpy()
    assert np.linalg.matrix_rank(rating_matrix - 2.5, tol=1e-9) <= 2
    assert compute_rmse(predictions.predicted - predictions.rating) < 0.25
