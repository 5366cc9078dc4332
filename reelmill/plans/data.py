"""Base tables shared by the queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.records import parse_records
from reelmill.plans.catalog.cleaning import get_accepted_rows, deduplicate_by_id
from reelmill.plans.catalog.lists import get_film_genres
from reelmill.plans.movies.reconcile import join_sources, reconcile_pairs
from reelmill.plans.people.credits import explode_credits
from reelmill.plans.ratings.validity import get_latest_ratings, valid_ratings
from reelmill.plans.wiki.cleaning import clean_wiki_records
from reelmill.sources.tables import read_table


class FilmData:
    """Raw and cleaned tables for one data directory. Each DataFrame is built lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def records(self) -> DataFrame:
        """All scraped wiki records, parsed from JSON."""
        return parse_records(self.raw("wiki_records"), "record_json")

    @cached_property
    def wiki(self) -> DataFrame:
        """The first wiki record for each film, with typed columns."""
        return clean_wiki_records(self.records)

    @cached_property
    def catalog(self) -> DataFrame:
        """Typed catalog rows, which may contain duplicate films."""
        return get_accepted_rows(self.raw("film_catalog"))

    @cached_property
    def films(self) -> DataFrame:
        """Typed catalog rows deduplicated by film id, keeping the first row."""
        return deduplicate_by_id(self.catalog)

    @cached_property
    def genres(self) -> DataFrame:
        """Genre names for each film id."""
        return get_film_genres(self.films)

    @cached_property
    def pairs(self) -> DataFrame:
        """Wiki rows joined to catalog rows."""
        return join_sources(self.wiki, self.catalog)

    @cached_property
    def movies(self) -> DataFrame:
        """Reconciled movies, with their source ``row_no`` and ``record_no``."""
        return reconcile_pairs(self.pairs)

    @cached_property
    def credits(self) -> DataFrame:
        """One row per film, role and person."""
        return explode_credits(self.wiki)

    @cached_property
    def valid_ratings(self) -> DataFrame:
        """Complete ratings with a value on the rating scale and a plausible timestamp, including duplicates."""
        return valid_ratings(self.raw("ratings"))

    @cached_property
    def current_ratings(self) -> DataFrame:
        """The latest valid rating for each user and movie."""
        return get_latest_ratings(self.valid_ratings)
