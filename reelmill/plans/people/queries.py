"""Entry points for the people queries, which read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmill.functions.text import blank_to_null, tidy_name
from reelmill.plans.data import FilmData
from reelmill.plans.people import network
from reelmill.plans.people.careers import build_track_records
from reelmill.plans.people.identity import resolve_people


def film_people_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film, role and person, with normalised names and billing positions."""
    return FilmData(spark, data_dir).credits.select(
        "imdb_id", "role", "person", "position"
    )


def resolve_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each credit a person id, merging spelling variants and disambiguating people with the same name."""
    credits = FilmData(spark, data_dir).credits.withColumn(
        "year", F.year("release_date")
    )
    return resolve_people(credits.select("imdb_id", "role", "person", "year")).drop(
        "year"
    )


def resolve_crew_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each crew credit a person id using only names and collaborators, keeping its page link."""
    crew = FilmData(spark, data_dir).raw("crew_credits")
    year = col("film_year").alias("year")
    person = blank_to_null(tidy_name(col("name"))).alias("person")
    return resolve_people(
        crew.select("credit_no", "imdb_id", year, "role", person, "link_no")
    )


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each director's films in order, with the audience rating and the revenue of their earlier films."""
    data = FilmData(spark, data_dir)
    return build_track_records(data.movies, data.raw("ratings"))


def frequent_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of people who have worked on at least two films together."""
    return network.find_collaborators(FilmData(spark, data_dir).credits)


def costar_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank centrality in the co-star graph."""
    return network.compute_actor_centrality(
        network.get_cast_memberships(FilmData(spark, data_dir).wiki)
    )


def costar_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most films."""
    return network.compute_degrees_of_separation(
        network.get_cast_memberships(FilmData(spark, data_dir).wiki)
    )
