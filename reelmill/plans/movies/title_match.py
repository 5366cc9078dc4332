"""Fuzzy matching on title and year for films missed by the IMDb ID join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    year,
)

from reelmill.functions.text import (
    PARENTHETICAL_PATTERN,
    replace_pattern,
    simplify_title,
)
from reelmill.operators.columns import compute_once
from reelmill.operators.joins import join_inner_suffixed
from reelmill.operators.near_text import find_pairs_within_one_edit
from reelmill.operators.skew import join_skewed
from reelmill.plans.movies.reconcile import (
    METRIC_SOURCE_COLUMNS,
    MOVIE_COLUMNS,
    SUFFIXES,
    movie_column,
)
from reelmill.workspace import materialize

MAX_YEAR_GAP = 1
# Tolerances for agreement between sources: absolute for runtime (minutes), relative for budget and revenue.
MAX_MINUTES_GAP, MAX_AMOUNT_GAP = 1, 0.05
# Digits and Roman numerals, which distinguish a sequel from the original.
SEQUEL_NUMBER_PATTERN = r"[0-9]+|\b[IVX]+\b"


def _with_title_key(df: DataFrame, id_col: str, source: str) -> DataFrame:
    keyed = compute_once(
        df, key=simplify_title(col("title")), year=year("release_date")
    )
    valid = keyed.dropna(subset=["key", "year"]).select(id_col, "title", "key", "year")
    return materialize(
        valid.toDF(id_col, f"title_{source}", f"key_{source}", f"year_{source}")
    )


def _find_best_candidates(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows of ``fuzzy_match_unpaired``, plus ``is_tied`` to flag ties for the best candidate.

    Rows are reduced to distinct titles and years before comparison, so common titles do not cause a join
    explosion. Every candidate is still counted.
    """
    wiki = materialize(wiki.select("record_no", "imdb_id", "title", "release_date"))
    catalog = materialize(catalog.select("row_no", "imdb_id", "title", "release_date"))
    unmatched_wiki = wiki.join(
        catalog.select("imdb_id").distinct(), "imdb_id", "left_anti"
    )
    unmatched_catalog = join_skewed(
        catalog, wiki.select("imdb_id"), ["imdb_id"], "left_anti", spread_by=["row_no"]
    )
    wiki_titles = _with_title_key(unmatched_wiki, "record_no", "wiki")
    catalog_titles = _with_title_key(unmatched_catalog, "row_no", "kaggle")

    wiki_keys = ["key_wiki", "year_wiki"]
    catalog_keys = ["key_kaggle", "year_kaggle"]
    candidates = catalog_titles.groupBy(*catalog_keys).agg(
        count("*").alias("n_rows"),
        F.min(struct("row_no", "title_kaggle")).alias("first"),
        F.max("row_no").alias("last_row_no"),
    )
    similar_titles = find_pairs_within_one_edit(
        wiki_titles.select("key_wiki"), catalog_titles.select("key_kaggle")
    )
    years = sequence(col("year_wiki") - MAX_YEAR_GAP, col("year_wiki") + MAX_YEAR_GAP)
    lookup_keys = (
        wiki_titles.select(*wiki_keys)
        .distinct()
        .join(similar_titles, "key_wiki")
        .withColumn("year_kaggle", explode(years))
    )
    year_gap = F.abs(col("year_wiki") - col("year_kaggle")).alias("year_gap")
    best_matches = (
        lookup_keys.join(candidates, catalog_keys)
        .groupBy(*wiki_keys)
        .agg(
            F.min(
                struct("edits", year_gap, "first.row_no", "first.title_kaggle")
            ).alias("best"),
            F.sum("n_rows").alias("n_candidates"),
            F.max(struct(-col("edits"), -year_gap, "last_row_no"))["last_row_no"].alias(
                "last_best"
            ),
        )
    )
    return join_skewed(
        wiki_titles, best_matches, wiki_keys, spread_by=["record_no"]
    ).select(
        "record_no",
        "best.row_no",
        "title_wiki",
        "best.title_kaggle",
        "best.edits",
        "best.year_gap",
        "n_candidates",
        (col("last_best") != col("best.row_no")).alias("is_tied"),
    )


def fuzzy_match_unpaired(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the best unmatched catalog row for each unmatched wiki row, within edit distance 1 and one year."""
    return _find_best_candidates(wiki, catalog).drop("is_tied")


def _has_same_sequel_number() -> Column:
    """Check whether the normalized titles match exactly or both titles contain the same sequel numbers."""
    stripped_titles = (
        replace_pattern(col(f"title{suffix}"), PARENTHETICAL_PATTERN)
        for suffix in SUFFIXES
    )
    catalog_numbers, wiki_numbers = (
        regexp_extract_all(title, lit(SEQUEL_NUMBER_PATTERN), 0)
        for title in stripped_titles
    )
    return (col("edits") == 0) | (catalog_numbers == wiki_numbers)


def _has_corroborating_attribute() -> Column:
    has_match = col("release_date_wiki") == col("release_date_kaggle")
    for metric, (catalog_col, wiki_col) in METRIC_SOURCE_COLUMNS.items():
        tolerance = (
            MAX_MINUTES_GAP
            if metric == "runtime"
            else MAX_AMOUNT_GAP * col(catalog_col)
        )
        has_match |= (
            (col(catalog_col) > 0)
            & (col(wiki_col) > 0)
            & (F.abs(col(catalog_col) - col(wiki_col)) <= tolerance)
        )
    return has_match


def recover_movies_by_title(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build additional movie rows from high-confidence title matches.

    A match is accepted if the best candidate is not tied, the sequel numbers match, at least one other attribute
    agrees (exact date, runtime, budget or revenue), and no other qualifying wiki page matches the same catalog row.
    Either source's ID may be wrong, so both are returned: ``imdb_id`` from the catalog and ``wiki_imdb_id``.
    """
    wiki = materialize(wiki)
    matches = (
        _find_best_candidates(wiki, catalog)
        .filter("NOT is_tied")
        .select("row_no", "record_no", "edits")
    )
    pairs = join_inner_suffixed(
        catalog.join(matches, "row_no"), wiki, ["record_no"], SUFFIXES, hot=[]
    )
    confirmed = pairs.filter(
        _has_same_sequel_number() & _has_corroborating_attribute()
    ).withColumnRenamed("imdb_id_kaggle", "imdb_id")
    wiki_id = col("imdb_id_wiki").alias("wiki_imdb_id")
    movies = materialize(
        confirmed.select(
            "row_no", "record_no", *map(movie_column, MOVIE_COLUMNS), wiki_id
        )
    )
    match_counts = movies.groupBy("row_no").agg(
        F.min("record_no").alias("record_no"), count("*").alias("n")
    )
    return movies.join(
        match_counts.filter("n = 1"), ["row_no", "record_no"], "left_semi"
    )
