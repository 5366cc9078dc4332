"""Data quality reports on source agreement and on the rows retained or dropped by the merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    lower,
    nullifzero,
    trim,
    try_divide,
    unix_date,
    when,
)

from reelmill.functions.text import is_blank
from reelmill.operators.columns import unpivot_cases
from reelmill.operators.distributions import build_2d_histograms
from reelmill.operators.filters import drop_rows_where, holds, is_mismatch
from reelmill.operators.profiling import count_rows_by_stage, summarize
from reelmill.plans.catalog.cleaning import is_accepted
from reelmill.plans.movies.reconcile import (
    METRIC_SOURCE_COLUMNS,
    OLD_BEFORE,
    RECENT_AFTER,
    is_suspect_match,
    movie_column,
)
from reelmill.plans.wiki.cleaning import is_film, has_director_and_link, title_id

PAIR_TITLE_COLUMNS = ("row_no", "record_no", "imdb_id", "title_wiki", "title_kaggle")


def find_title_mismatches(pairs: DataFrame) -> DataFrame:
    """Return pairs whose titles differ, classified by ``kind``: missing, case or whitespace only, or different."""
    wiki_title = col("title_wiki")
    catalog_title = col("title_kaggle")
    kind = (
        when(wiki_title.isNull() | catalog_title.isNull(), "missing")
        .when(lower(trim(wiki_title)) == lower(trim(catalog_title)), "case_or_space")
        .otherwise("different")
    )
    return pairs.filter(is_mismatch(wiki_title, catalog_title)).select(
        *PAIR_TITLE_COLUMNS, kind.alias("kind")
    )


def find_missing_values(pairs: DataFrame) -> DataFrame:
    """Return one row per pair and ``problem``: a blank catalog title, or a missing or unparseable wiki date."""
    checks = {
        "blank_title": {"found": is_blank(col("title_kaggle"))},
        "no_wiki_date": {"found": col("release_date_wiki").isNull()},
    }
    violations = pairs.select("*", unpivot_cases("problem", checks)).filter("found")
    return violations.select(
        "row_no", "problem", "record_no", "imdb_id", "title_wiki", "release_date_kaggle"
    )


def find_suspect_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs dropped during reconciliation, with both release dates and their difference in days."""
    date_cols = ("release_date_wiki", "release_date_kaggle")
    return pairs.filter(is_suspect_match()).select(
        *PAIR_TITLE_COLUMNS, *date_cols, datediff(*date_cols).alias("days_apart")
    )


def compute_agreement_density(pairs: DataFrame) -> DataFrame:
    """Build 10x10 histograms of wiki values against catalog values. Null runtimes and amounts count as 0."""
    measures = {
        name: (coalesce(wiki_col, lit(0)), coalesce(catalog_col, lit(0)))
        for name, (catalog_col, wiki_col) in METRIC_SOURCE_COLUMNS.items()
    }
    # A few revenue outliers push all other values into one bin, so add a second histogram without them.
    measures["revenue_under_billion"] = (
        when(col("box_office") < 1e9, col("box_office")),
        measures["revenue"][1],
    )
    measures["release_date"] = (
        unix_date("release_date_wiki"),
        unix_date("release_date_kaggle"),
    )
    return build_2d_histograms(pairs, measures).withColumnsRenamed(
        {"x_bin": "wiki_bin", "y_bin": "catalog_bin"}
    )


def compute_parser_accuracy(
    pairs: DataFrame, relative_tolerance: float = 0.05, tolerance_days: int = 31
) -> DataFrame:
    """Count, per measure, the parsed wiki values that match the catalog exactly or within tolerance."""
    errors = {
        name: (
            try_divide(
                F.abs(nullifzero(wiki_col) - col(catalog_col)),
                F.abs(col(catalog_col) * 1.0),
            ),
            relative_tolerance,
        )
        for name, (catalog_col, wiki_col) in METRIC_SOURCE_COLUMNS.items()
    }
    errors["release_date"] = (
        F.abs(datediff("release_date_wiki", "release_date_kaggle")),
        tolerance_days,
    )
    cases = {
        name: {
            "n_pairs": count("*"),
            "n_compared": count(error),
            # Allow for floating-point error: "$4.1 million" is a product of two floats and may not equal 4100000.
            "n_equal": count_if(error < 1e-12),
            "n_close": count_if(error <= tolerance),
        }
        for name, (error, tolerance) in errors.items()
    }
    return summarize(drop_rows_where(pairs, is_suspect_match()), "measure", cases)


def trace_metric_sources(pairs: DataFrame) -> DataFrame:
    """Return both source values, the final value and its origin for each movie and metric."""
    cases = {
        name: {
            "catalog_value": col(catalog_col).cast("double"),
            "wiki_value": col(wiki_col),
            "final_value": movie_column(name),
        }
        for name, (catalog_col, wiki_col) in METRIC_SOURCE_COLUMNS.items()
    }
    metrics = drop_rows_where(pairs, is_suspect_match()).select(
        "row_no", "imdb_id", unpivot_cases("measure", cases)
    )
    catalog_value = col("catalog_value")
    wiki_value = col("wiki_value")
    origin = (
        when(catalog_value.isNull(), "catalog_null")
        .when(catalog_value != 0, "catalog")
        .when(wiki_value != 0, "wiki")
    )
    return metrics.select(
        "row_no",
        "measure",
        "imdb_id",
        catalog_value,
        wiki_value,
        "final_value",
        origin.otherwise("unknown").alias("origin"),
        when(wiki_value != 0, try_divide(wiki_value, catalog_value)).alias("ratio"),
    )


def compute_match_coverage(wiki: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Report which sources contain each IMDb ID and how many movie rows it produces.

    The catalog is pre-aggregated by ID, so the join is one-to-one.
    """
    catalog_flags = raw_catalog.filter(col("imdb_id") != "").select(
        "imdb_id",
        is_accepted().alias("accepted"),
        (col("release_date").try_cast("date") < OLD_BEFORE).alias("old"),
    )
    counts = catalog_flags.groupBy("imdb_id").agg(
        count_if("accepted").alias("catalog_rows"),
        count_if(~col("accepted")).alias("rejected_rows"),
        count_if(col("accepted") & col("old")).alias("old_rows"),
    )
    pages = wiki.filter(col("imdb_id").isNotNull()).select(
        "imdb_id", "record_no", "release_date"
    )
    in_wiki = col("record_no").isNotNull()
    in_catalog = col("catalog_rows") > 0
    ids = (
        pages.join(counts, "imdb_id", "full")
        .fillna(0, counts.columns[1:])
        .filter(in_wiki | in_catalog)
    )
    suspect_rows = when(col("release_date") > RECENT_AFTER, col("old_rows")).otherwise(
        0
    )
    movie_rows = col("catalog_rows") - suspect_rows
    status = (
        when(~in_wiki, "catalog_only")
        .when(movie_rows > 0, "merged")
        .when(in_catalog, "bad_match")
        .when(col("rejected_rows") > 0, "catalog_rejected")
        .otherwise("wiki_only")
    )
    return ids.select(
        "imdb_id",
        status.alias("status"),
        "record_no",
        "catalog_rows",
        "rejected_rows",
        when(in_wiki, movie_rows).otherwise(0).alias("movie_rows"),
    )


def compute_cleaning_funnel(
    records: DataFrame, raw_catalog: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Count the rows remaining after each stage of wiki cleaning, catalog cleaning and merging."""
    row_count = count("*")
    flags = records.select(
        has_director_and_link().alias("linked"),
        is_film().alias("film"),
        title_id().alias("imdb_id"),
    )
    wiki_stages = {
        "wiki_raw": row_count,
        "wiki_linked": count_if("linked"),
        "wiki_films": count_if("film"),
        "wiki_unique": count_distinct(when(col("film"), coalesce("imdb_id", lit("")))),
    }
    catalog_stages = {
        "catalog_raw": row_count,
        "catalog_not_adult": count_if(col("adult") == "False"),
        "catalog_typed": count_if(is_accepted()),
    }
    movie_stages = {
        "movies_matched": row_count,
        "movies_reconciled": count_if(~holds(is_suspect_match())),
    }
    return (
        count_rows_by_stage(flags, wiki_stages)
        .union(count_rows_by_stage(raw_catalog, catalog_stages))
        .union(count_rows_by_stage(pairs, movie_stages))
    )
