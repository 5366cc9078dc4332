"""Record linkage between wiki pages and catalog rows without ids, trained on pairs whose ids match.

Candidates come from blocking keys: attribute combinations, such as title and year, that identify exactly
one film in the catalog. A title shared by several films is combined with every subset of the tie-breaker
attributes, so any film that a subset uniquely identifies becomes a candidate. Each page therefore gets only
a few candidates however common its title is, and a logistic regression selects among them.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    get,
    greatest,
    levenshtein,
    lit,
    log,
    nullifzero,
    regexp_replace,
    rint,
    transform,
    when,
    xxhash64,
    year,
    zip_with,
)

from reelmill.functions.text import simplify_title
from reelmill.operators.dedup import dedup_keep_first
from reelmill.operators.filters import holds
from reelmill.operators.near_text import find_pairs_within_one_edit
from reelmill.operators.skew import join_skewed
from reelmill.plans.catalog.lists import listed_names
from reelmill.plans.learning.splits import split_by_release
from reelmill.workspace import materialize, materialize_with_metrics

BLOCKING_KEYS = (
    ("title",),
    ("title", "date"),
    ("date", "minutes"),
    ("year", "minutes", "company"),
    ("year", "minutes", "budget"),
    ("year", "minutes", "revenue"),
    ("year", "budget", "revenue"),
    ("year", "minutes", "budget", "revenue"),
)
TIE_BREAKERS = (
    "year",
    "minutes",
    "budget",
    "revenue",
    "company",
    "country",
    "language",
)
MIN_CONFIDENCE = 0.5


def _normalize_title(title_col: str) -> Column:
    return simplify_title(regexp_replace(title_col, r"(?i)^\s*(the|an?)\s+", ""))


def _match_attributes(
    prefix: str, runtime_col: str, revenue_col: str, list_cols: Iterable[Column]
) -> list[Column]:
    """Return a source's match attributes as ``<prefix>_<name>``. Amounts are log-scaled; zeros (unknown) become null."""
    attributes = {
        "id": col("imdb_id"),
        "title": _normalize_title("title"),
        "date": col("release_date"),
        "year": year("release_date"),
        "minutes": nullifzero(runtime_col),
        "budget": log("budget"),
        "revenue": log(revenue_col),
        **dict(zip(("companies", "countries", "languages"), list_cols)),
    }
    return [
        attribute.alias(f"{prefix}_{name}") for name, attribute in attributes.items()
    ]


def _explode_blocking_keys(prefix: str) -> Column:
    """Emit one hash per blocking key with no null attributes. Requires ``title``, ``is_shared`` and ``year`` columns."""
    attributes = {
        "title": col("title"),
        "year": col("year"),
        "date": col(f"{prefix}_date"),
        "minutes": col(f"{prefix}_minutes"),
        "company": get(f"{prefix}_companies", 0),
        "country": array_min(f"{prefix}_countries"),
        "language": array_min(f"{prefix}_languages"),
        "budget": rint(col(f"{prefix}_budget") * 10),
        "revenue": rint(col(f"{prefix}_revenue") * 10),
    }
    key_hashes = [
        when(
            reduce(and_, (attributes[name].isNotNull() for name in blocking_key)),
            xxhash64(lit(index), *(attributes[name] for name in blocking_key)),
        )
        for index, blocking_key in enumerate(BLOCKING_KEYS)
    ]
    tie_breaker_hashes = array(
        *(
            when(attributes[name].isNotNull(), xxhash64(lit(name), attributes[name]))
            for name in TIE_BREAKERS
        )
    )
    subset_hashes = aggregate(
        F.filter(tie_breaker_hashes, lambda x: x.isNotNull() & col("is_shared")),
        array(when(col("is_shared"), xxhash64("title"))),
        lambda acc, x: concat(
            acc, transform(acc, lambda key_hash: xxhash64(key_hash, x))
        ),
    )
    return explode(array_compact(concat(array(*key_hashes), subset_hashes))).alias(
        "clue"
    )


def _generate_candidate_pairs(pages_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the distinct ``record_no`` and ``row_no`` pairs that share a blocking key unique to one film."""
    title_variant = explode(array_distinct(array("row_title", "original_title")))
    catalog_variants_df = catalog_df.withColumn("title", title_variant).withColumn(
        "year", col("row_year")
    )
    titles_df = materialize(
        catalog_variants_df.dropna(subset=["title"])
        .groupBy("title")
        .agg((count("*") > 1).alias("is_shared"))
    )
    unique_keys_df = (
        join_skewed(
            catalog_variants_df, titles_df, ["title"], "left", spread_by=["row_no"]
        )
        .select(
            "row_no",
            xxhash64("row_title", "row_date").alias("film"),
            _explode_blocking_keys("row"),
        )
        .groupBy("clue")
        .agg(
            F.min("row_no").alias("row_no"),
            (F.min("film") == F.max("film")).alias("is_one_film"),
        )
        .filter("is_one_film")
    )
    fuzzy_titles_df = find_pairs_within_one_edit(
        pages_df.select("page_title"), titles_df.select("title")
    ).join(titles_df, "title")
    page_variants_df = join_skewed(
        pages_df, fuzzy_titles_df, ["page_title"], "left", spread_by=["record_no"]
    )
    years = explode(array(*(col("page_year") + offset for offset in (-1, 0, 1))))
    page_keys_df = materialize(
        page_variants_df.withColumn("year", years).select(
            "record_no", _explode_blocking_keys("page")
        )
    )
    candidates_df = join_skewed(
        page_keys_df, unique_keys_df, ["clue"], spread_by=["record_no"]
    )
    return materialize(candidates_df.select("record_no", "row_no").distinct())


def _comparison_features() -> Column:
    """Build the comparison vector: 1 where the sources agree, -1 where they disagree and 0 where a value is missing."""

    def abs_diff(attribute: str) -> Column:
        return F.abs(col(f"page_{attribute}") - col(f"row_{attribute}"))

    def has_overlap(attribute: str) -> Column:
        page_col = f"page_{attribute}"
        row_col = f"row_{attribute}"
        return when(
            (array_size(page_col) > 0) & (array_size(row_col) > 0),
            arrays_overlap(page_col, row_col),
        )

    def title_within(max_edits: int) -> Column:
        distances = (
            levenshtein("page_title", title_col, max_edits)
            for title_col in ("row_title", "original_title")
        )
        return greatest(*distances) >= 0

    comparisons = [
        title_within(0),
        title_within(2),
        col("page_date") == col("row_date"),
        abs_diff("year") == 0,
        abs_diff("year") <= 1,
        abs_diff("minutes") == 0,
        abs_diff("minutes") <= 5,
        abs_diff("budget") <= 0.05,
        abs_diff("revenue") <= 0.05,
        has_overlap("companies"),
        has_overlap("countries"),
        has_overlap("languages"),
    ]
    return array(
        *(
            coalesce(is_match.cast("double") * 2 - 1, lit(0.0))
            for is_match in comparisons
        )
    )


def _with_confidence(features_df: DataFrame) -> DataFrame:
    """Add each candidate's match probability. Features are weighted equally if the training data lacks either class."""
    is_train = col("split") == "train"
    label = col("label")
    features_df, class_counts = materialize_with_metrics(
        features_df,
        right=count_if(is_train & (label == 1)),
        wrong=count_if(is_train & (label == 0)),
    )
    intercept, terms = 0.0, col("evidence")
    if class_counts["right"] and class_counts["wrong"]:
        train_df = features_df.filter(is_train).withColumn(
            "features", array_to_vector("evidence")
        )
        model = LogisticRegression(regParam=0.01, maxIter=15).fit(train_df)
        intercept = model.intercept
        terms = zip_with(
            terms,
            lit(model.coefficients.toArray().tolist()),
            lambda feature, weight: feature * weight,
        )
    log_odds = aggregate(terms, lit(intercept), lambda acc, x: acc + x)
    return features_df.withColumn("confidence", 1 / (1 + exp(-log_odds)))


def match_without_ids(wiki_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Select the best catalog row, if any, for each wiki row that has no id match or is held out as ``test``.

    Ids are used only to split the pages and to label the candidates in the ``train`` split.
    """
    catalog_ids_df = (
        catalog_df.select("imdb_id").distinct().withColumn("listed", lit(True))
    )
    page_list_cols = map(col, ("production_companies", "country", "language"))
    pages_df = materialize(
        wiki_df.join(catalog_ids_df, "imdb_id", "left").select(
            "record_no",
            split_by_release(col("listed").isNotNull(), unlabelled="unmatched").alias(
                "split"
            ),
            *_match_attributes("page", "running_time", "box_office", page_list_cols),
        )
    )
    catalog_list_cols = map(
        listed_names,
        ("production_companies", "production_countries", "spoken_languages"),
    )
    catalog_attrs_df = materialize(
        catalog_df.select(
            "row_no",
            _normalize_title("original_title").alias("original_title"),
            *_match_attributes("row", "runtime", "revenue", catalog_list_cols),
        )
    )
    candidates_df = join_skewed(
        _generate_candidate_pairs(pages_df, catalog_attrs_df),
        catalog_attrs_df,
        ["row_no"],
        spread_by=["record_no"],
    )
    label = holds(col("page_id") == col("row_id")).cast("double")
    features_df = candidates_df.join(pages_df, "record_no").select(
        "record_no",
        "split",
        "row_no",
        _comparison_features().alias("evidence"),
        label.alias("label"),
    )
    needs_prediction = col("split") != "train"
    matches_df = _with_confidence(features_df).filter(
        needs_prediction & (col("confidence") >= MIN_CONFIDENCE)
    )
    best_matches_df = dedup_keep_first(
        matches_df, ["record_no"], [desc("confidence"), "row_no"]
    )
    target_pages_df = pages_df.filter(needs_prediction).select("record_no", "split")
    return target_pages_df.join(
        best_matches_df.select("record_no", "row_no", "confidence"), "record_no", "left"
    )
