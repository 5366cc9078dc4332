"""Explode the cast and crew arrays of the cleaned wiki table into credit rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from reelmill.functions.text import tidy_name
from reelmill.operators.columns import compute_once, unpivot_cases

ROLES = (
    "director",
    "producers",
    "writers",
    "starring",
    "cinematography",
    "editors",
    "composers",
)


def explode_credits(wiki: DataFrame, roles: tuple[str, ...] = ROLES) -> DataFrame:
    """Return one row per film, ``role`` and cleaned ``person`` name, with billing ``position`` and release date."""
    films = wiki.filter(col("imdb_id").isNotNull())
    cases = {role: {"names": col(role)} for role in roles}
    names_by_role = films.select(
        "imdb_id", "release_date", unpivot_cases("role", cases)
    )
    exploded = names_by_role.select(
        "imdb_id", "release_date", "role", posexplode("names").alias("index", "name")
    )
    people = compute_once(exploded, person=tidy_name(col("name"))).filter(
        col("person") != ""
    )
    return people.groupBy("imdb_id", "role", "person").agg(
        (F.min("index") + 1).alias("position"),
        F.min("release_date").alias("release_date"),
    )
