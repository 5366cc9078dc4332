"""Entry points for the rating queries, which read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmill.functions.casts import is_finite
from reelmill.plans.data import FilmData
from reelmill.plans.ratings import activity, links, scores, validity
from reelmill.plans.ratings.similarity import find_similar_films
from reelmill.plans.ratings.storage import CurrentRatingsTable, MonthlyExport
from reelmill.workspace import materialize, save, new_scratch_path


def validate_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and quarantined ratings to separate partitions in ``output_dir`` and count validation failures."""
    ratings = FilmData(spark, data_dir).raw("ratings")
    return validity.build_validation_report(
        validity.split_by_validity(
            ratings, output_dir or new_scratch_path(spark, "checked")
        )
    )


def _read_finite_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return FilmData(spark, data_dir).raw("ratings").filter(is_finite(col("rating")))


def export_ratings_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ratings to ``output_dir`` partitioned by month, rewrite the latest partition and return a summary."""
    ratings = FilmData(spark, data_dir).raw("ratings")
    export = MonthlyExport(spark, output_dir or new_scratch_path(spark, "months"))
    export.write(ratings)
    if months := export.months():
        export.rewrite(ratings, months[-1])
    return export.summary()


def rating_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each rated movie's id matches its catalog id."""
    data = FilmData(spark, data_dir)
    return links.audit_movie_ids(
        data.raw("ratings"), data.raw("film_links"), data.catalog
    )


def link_title_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare title ids in the link table with the catalog, and report which film a mismatched id belongs to."""
    data = FilmData(spark, data_dir)
    return links.audit_title_links(data.raw("film_links"), data.films)


def linked_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each catalog film's ratings per rating value, joining through the link table."""
    data = FilmData(spark, data_dir)
    return links.compute_linked_distribution(
        data.films, data.raw("film_links"), data.raw("ratings")
    )


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each catalog film's current ratings, alongside the catalog's vote average."""
    data = FilmData(spark, data_dir)
    return scores.summarize_ratings(data.films, data.current_ratings)


def top_films_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films per genre by Bayesian average, which shrinks small samples towards the mean."""
    data = FilmData(spark, data_dir)
    return scores.rank_films_by_genre(data.genres, data.current_ratings)


def debiased_film_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's score, corrected for user rating bias."""
    return scores.compute_debiased_scores(FilmData(spark, data_dir).current_ratings)


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar movies to each movie, by Jaccard similarity of their fans."""
    return find_similar_films(FilmData(spark, data_dir).current_ratings)


def film_rating_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each movie's ratings by month, with cumulative and trailing twelve-month averages."""
    return activity.build_monthly_timeline(FilmData(spark, data_dir).valid_ratings)


def ratings_by_film_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by release decade and years since the film's release."""
    data = FilmData(spark, data_dir)
    return activity.aggregate_by_film_age(data.films, data.valid_ratings)


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a movie's daily rater count, such as those caused by a voting campaign."""
    return activity.detect_bursts(FilmData(spark, data_dir).valid_ratings)


def approx_genre_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct raters per genre and year, with totals, and save the sketches to ``output_dir``."""
    data = FilmData(spark, data_dir)
    sketches = activity.build_audience_sketches(data.genres, data.valid_ratings)
    return activity.estimate_audience_sizes(
        save(sketches, output_dir or new_scratch_path(spark, "sketches"))
    )
