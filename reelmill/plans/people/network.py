"""Collaboration network analysis. Large casts are never expanded into all pairwise combinations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from reelmill.operators.networks import compute_shortest_distances, pagerank
from reelmill.operators.overlap import Overlaps
from reelmill.plans.people.credits import explode_credits
from reelmill.workspace import materialize, materialize_with_metrics


def find_collaborators(credits: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return pairs of people who share at least ``min_shared`` films in any role, with the release date range."""
    person_films = credits.select("person", "imdb_id", "release_date").distinct()
    memberships = materialize(person_films.toDF("item", "group", "release_date"))
    pairs = Overlaps(memberships, min_shared, mark="release_date").all_pairs()
    column_mapping = {
        "item_a": "person_a",
        "item_b": "person_b",
        "n_shared": "n_shared",
        "n_groups_a": "n_films_a",
        "n_groups_b": "n_films_b",
        "least": "first_release",
        "greatest": "last_release",
    }
    return pairs.select(*column_mapping).toDF(*column_mapping.values())


def get_cast_memberships(wiki: DataFrame) -> DataFrame:
    """Return a membership table with the actor as ``item`` and the film as ``group``."""
    cast_credits = explode_credits(wiki, ("starring",)).select("person", "imdb_id")
    return materialize(cast_credits.toDF("item", "group"))


def compute_actor_centrality(memberships: DataFrame) -> DataFrame:
    """Compute the co-star count and PageRank of each actor with at least one co-star."""
    return pagerank(memberships).toDF("person", "n_costars", "score")


def compute_degrees_of_separation(memberships: DataFrame) -> DataFrame:
    """Compute each actor's shortest-path distance from the actor with the most films, or null if unreachable."""
    actors = materialize(memberships.groupBy("item").agg(count("*").alias("n_films")))
    source, metrics = materialize_with_metrics(
        actors.orderBy(desc("n_films"), "item").limit(1), name=F.max("item")
    )
    return actors.join(
        compute_shortest_distances(memberships, source), "item", "left"
    ).select(
        col("item").alias("person"),
        "n_films",
        lit(metrics["name"]).cast("string").alias("centre"),
        "distance",
    )
