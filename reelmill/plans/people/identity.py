"""Entity resolution: determine which credits refer to the same person.

1. Names are normalized to a *spelling*, ignoring case, accents, whitespace, punctuation and surname-first order.
2. Two spellings are *similar* if their edit distance is 1 or one abbreviates the other, unless they co-occur in
   the same credit list. Similar spellings are grouped into a candidate cluster, called a *family*.
3. A *partner* of a family is any other family, in any role, that shares at least two films and a minimum fraction
   of its own films with it. Films connected through partners, directly or transitively, form one *career*.
4. Similar spellings within a career resolve to one person. Rare typos of long names are merged without this evidence.
5. A name whose films mostly belong to separate careers is split into *namesakes* (different people with the same
   name). A time gap alone never causes a split.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reelmill.functions.text import fold_name
from reelmill.operators.components import connected_components
from reelmill.operators.dedup import dedup_keep_first
from reelmill.operators.near_text import find_pairs_within_one_edit
from reelmill.operators.overlap import Overlaps
from reelmill.operators.skew import join_skewed
from reelmill.workspace import materialize

# Typo thresholds: minimum spelling length, maximum credit count, and minimum frequency ratio of the similar spelling.
STRAY_LENGTH, STRAY_CREDITS, STRAY_RATIO = 8, 3, 3
# Minimum fraction of a partner's films that must be shared. Below this, two co-occurrences with a prolific
# collaborator or a very common name may be coincidental.
MIN_PARTNER_SHARE = 0.1
# Minimum link strength relative to the film's strongest partner link. Filters out occasional collaborators.
MIN_LINK_SHARE = 0.4
# Minimum fraction of a name's films that must belong to careers for the name to be split.
MIN_CAREER_COVERAGE = 0.6

_MIDDLE_INITIALS = r"(?<= )(\p{L}\.? )+"
_REST_OF_FIRST_NAME = r"(?<=^\p{L})\S+(?= )"


def _reorder_surname_first() -> Column:
    """Convert ``person`` from "Last, First" to "First Last"."""
    return regexp_replace("person", r"^([^,]+), (?![JS]r\b)([^,]+)$", "$2 $1")


def _count_spellings(credits: DataFrame) -> DataFrame:
    """Return each ``spelling`` with its credit count ``n`` and its abbreviated forms."""
    name = F.max(_reorder_surname_first())
    without_initials = regexp_replace(name, _MIDDLE_INITIALS, "")
    forms = array(
        without_initials,
        *(
            regexp_replace(full_name, _REST_OF_FIRST_NAME, "")
            for full_name in (name, without_initials)
        ),
    )
    short_forms = array_distinct(transform(forms, lambda form: fold_name(form))).alias(
        "short_forms"
    )
    return (
        credits.dropna(subset=["spelling"])
        .groupBy("spelling")
        .agg(count("*").alias("n"), short_forms)
    )


def _find_similar_spellings(credits: DataFrame) -> DataFrame:
    """Pair each ``spelling`` with every similar, more frequent one (``usual``), breaking ties alphabetically."""
    spellings = materialize(_count_spellings(credits))
    pair_keys = ["spelling", "usual"]
    edit_pairs = find_pairs_within_one_edit(spellings.select("spelling"), "usual")
    abbreviations = spellings.select(
        "spelling", explode("short_forms").alias("usual"), lit(None).alias("edits")
    )
    pairs = edit_pairs.union(abbreviations).union(
        abbreviations.select("usual", "spelling", "edits")
    )
    pairs = (
        pairs.filter("spelling != usual")
        .groupBy(*pair_keys)
        .agg(F.min("edits").alias("edits"))
    )
    counts = spellings.select("spelling", "n")
    pairs_with_counts = pairs.join(counts, "spelling").join(
        counts.toDF("usual", "n_usual"), "usual"
    )
    candidates = materialize(
        pairs_with_counts.filter("n < n_usual OR (n = n_usual AND usual < spelling)")
    )

    occurrences = credits.select("spelling", "imdb_id", "role")
    candidate_credits = join_skewed(
        occurrences, candidates.select(*pair_keys), ["spelling"], spread_by=["imdb_id"]
    )
    cooccurring = candidate_credits.join(
        occurrences.toDF("usual", "imdb_id", "role"),
        ["usual", "imdb_id", "role"],
        "left_semi",
    )
    return materialize(
        candidates.join(
            cooccurring.select(*pair_keys).distinct(), pair_keys, "left_anti"
        )
    )


def _map_to_canonical_spelling(
    similar_pairs: DataFrame, output_col: str, *group_cols: str
) -> DataFrame:
    """Map each spelling to its most frequent similar spelling, following at most two hops.

    Longer chains would merge distinct names.
    """
    keys = ["spelling", *group_cols]
    first_hop = materialize(
        dedup_keep_first(similar_pairs, keys, [desc("n_usual"), "usual"]).select(
            *keys, "usual"
        )
    )
    second_hop = first_hop.join(
        first_hop.toDF("usual", *group_cols, "further"), ["usual", *group_cols], "left"
    )
    return second_hop.select(*keys, coalesce("further", "usual").alias(output_col))


def _find_partner_links(memberships: DataFrame) -> DataFrame:
    """Find the strongly linked partners (``item_b``) per ``item_a`` and ``group``, with the minimum as ``lead``."""
    # Covering pairs are sufficient: a partner that covers another has at least the same share and link strength,
    # so it links every film that the other would.
    cooccurrences = Overlaps(memberships, min_shared=2).covering_pairs()
    partners = cooccurrences.filter(
        col("n_shared") >= MIN_PARTNER_SHARE * col("n_groups_b")
    )
    partners = partners.selectExpr(
        "item_a", "item_b", "n_shared * n_shared / n_groups_b AS bond"
    )
    partner_films = join_skewed(
        memberships.toDF("item_b", "group"), partners, ["item_b"], spread_by=["group"]
    )
    shared_films = partner_films.join(
        memberships.toDF("item_a", "group"), ["item_a", "group"], "left_semi"
    )
    film_window = Window.partitionBy("item_a", "group")
    links = shared_films.withColumn("strongest", F.max("bond").over(film_window))
    links = links.filter(col("bond") >= MIN_LINK_SHARE * col("strongest"))
    return links.select(
        "item_a", "group", "item_b", F.min("item_b").over(film_window).alias("lead")
    )


def _cluster_careers(credits: DataFrame) -> DataFrame:
    """Assign a ``career`` to each ``family`` and ``imdb_id`` with a partner, without self-joining large casts.

    Films with the same lead belong to one career, as do leads that share a partner. Connected components
    therefore only needs to run on the leads, and a stable team produces just one or two per member.
    """
    family_films = materialize(credits.select("family", "imdb_id").dropna().distinct())
    family_hash = xxhash64("family")
    film_hash = xxhash64("imdb_id")
    links = materialize(
        _find_partner_links(
            family_films.select(family_hash.alias("item"), film_hash.alias("group"))
        )
    )
    first_lead = F.min("lead").over(Window.partitionBy("item_a", "item_b"))
    edges = (
        links.select("item_a", "lead", first_lead.alias("first_lead"))
        .filter("lead != first_lead")
        .distinct()
    )
    node = xxhash64("item_a", "lead")
    components = connected_components(
        edges.select(node.alias("a"), xxhash64("item_a", "first_lead").alias("b"))
    )
    film_nodes = links.filter("item_b = lead").select(
        xxhash64("item_a", "group").alias("work"), node.alias("node")
    )
    careers = join_skewed(film_nodes, components, ["node"], "left", spread_by=["work"])
    careers = careers.select("work", coalesce("component", "node").alias("career"))
    return (
        family_films.withColumn("work", xxhash64(family_hash, film_hash))
        .join(careers, "work")
        .drop("work")
    )


def _resolve_name_variants(
    similar_pairs: DataFrame, spelling_careers: DataFrame
) -> DataFrame:
    """Map each variant ``spelling`` to its ``name_key`` per ``career``. A null career covers credits without one."""
    same_career = similar_pairs.join(spelling_careers, "spelling").join(
        spelling_careers.toDF("usual", "career"), ["usual", "career"], "left_semi"
    )
    same_career = materialize(same_career)
    is_rare = (col("n") <= STRAY_CREDITS) & (col("n_usual") >= STRAY_RATIO * col("n"))
    typos = similar_pairs.filter(
        is_rare & isnotnull("edits") & (length("spelling") >= STRAY_LENGTH)
    )
    # Variants confirmed within a career also apply to credits that have no career.
    fallback_mapping = _map_to_canonical_spelling(
        typos.unionByName(same_career.drop("career")), "name_key"
    )
    return _map_to_canonical_spelling(same_career, "name_key", "career").unionByName(
        fallback_mapping, allowMissingColumns=True
    )


def _with_name_keys(credits: DataFrame) -> DataFrame:
    """Add each credit's ``career``, if any, and replace its ``spelling`` with the resolved ``name_key``.

    Most spellings have no more frequent variant, so their credits bypass the lookup join and its shuffle.
    """
    similar_pairs = _find_similar_spellings(credits)
    family_mapping = _map_to_canonical_spelling(similar_pairs, "head")
    with_families = materialize(
        join_skewed(
            credits, family_mapping, ["spelling"], "left", spread_by=["imdb_id"]
        )
    )
    family = coalesce("head", "spelling").alias("family")
    careers = _cluster_careers(with_families.select(family, "imdb_id"))
    with_careers = join_skewed(
        with_families.select("*", family), careers, ["family", "imdb_id"], "left"
    )
    with_careers = materialize(with_careers.drop("family"))

    join_key = struct("spelling", "career").alias("stint")
    variant_mapping = _resolve_name_variants(
        similar_pairs, with_careers.select("spelling", "career").dropna().distinct()
    ).select(join_key, "name_key")
    variants = with_careers.filter("head IS NOT NULL").select("*", join_key)
    resolved = materialize(
        join_skewed(
            variants, variant_mapping, ["stint"], "left", spread_by=["imdb_id"]
        ).drop("stint")
    )
    keyed_credits = resolved.unionByName(
        with_careers.filter("head IS NULL"), allowMissingColumns=True
    )
    return keyed_credits.withColumn("name_key", coalesce("name_key", "spelling")).drop(
        "head", "spelling"
    )


def _find_namesakes(keyed_credits: DataFrame) -> DataFrame:
    """Return the careers of names shared by several people, with ``first_film`` and the name's ``n_namesakes``."""
    film_aggs = [
        count_distinct("imdb_id").alias("n_films"),
        F.min("imdb_id").alias("first_film"),
    ]
    careers = materialize(keyed_credits.groupBy("name_key", "career").agg(*film_aggs))
    is_multi_film = isnotnull("career") & (col("n_films") > 1)
    coverage = try_divide(
        F.sum(when(is_multi_film, col("n_films"))), F.sum("n_films")
    ).alias("coverage")
    name_stats = careers.groupBy("name_key").agg(
        count_if(is_multi_film).alias("n_namesakes"), coverage
    )
    ambiguous_names = name_stats.filter(
        (col("n_namesakes") > 1) & (col("coverage") >= MIN_CAREER_COVERAGE)
    )
    namesakes = join_skewed(
        careers.filter(is_multi_film),
        ambiguous_names,
        ["name_key"],
        spread_by=["career"],
    )
    return materialize(
        namesakes.select(
            "name_key", "career", struct("first_film", "n_namesakes").alias("namesake")
        )
    )


def _credit_context_keys() -> Column:
    """Return hashed lookup keys from most to least specific: (name, role, decade), (name, role) and (name)."""
    key_cols = [col("name_key"), col("role"), floor(col("year") / 10)]
    return array(*(xxhash64(lit(n), *key_cols[:n]) for n in (3, 2, 1)))


def _with_namesakes(keyed_credits: DataFrame, namesakes: DataFrame) -> DataFrame:
    """Add each credit's ``namesake``.

    Credits that match no namesake's career are assigned to the namesake with the most credits in the same role
    and decade, falling back to the same role and then to the name alone.
    """
    joined = join_skewed(
        keyed_credits, namesakes, ["name_key", "career"], "left", spread_by=["imdb_id"]
    )
    joined = materialize(joined.withColumn("circumstances", _credit_context_keys()))
    assigned = joined.dropna(subset=["namesake"]).select(
        "namesake", explode("circumstances").alias("circumstance")
    )
    most_frequent = dedup_keep_first(
        assigned.groupBy(*assigned.columns).count(),
        ["circumstance"],
        [desc("count"), "namesake"],
    )
    unassigned = joined.filter(isnull("namesake")).select("circumstances").distinct()
    unassigned = unassigned.select(
        "circumstances", posexplode("circumstances").alias("vagueness", "circumstance")
    )
    candidates = join_skewed(
        unassigned, most_frequent, ["circumstance"], spread_by=["circumstances"]
    )
    fallbacks = candidates.groupBy("circumstances").agg(
        min_by("namesake", "vagueness").alias("guess")
    )
    with_fallbacks = join_skewed(
        joined, fallbacks, ["circumstances"], "left", spread_by=["imdb_id"]
    )
    return with_fallbacks.withColumn("namesake", coalesce("namesake", "guess"))


def resolve_people(credits: DataFrame) -> DataFrame:
    """Add ``person_id``, ``canonical_name`` and ``n_namesakes`` (people sharing the name) to every credit.

    Expects the columns ``imdb_id``, ``role``, ``year`` and ``person`` (the cleaned name), all nullable. The
    canonical name is the most frequent written form. Credits without a name get nulls in the added columns.
    """
    keyed_credits = _with_name_keys(
        materialize(credits.withColumn("spelling", fold_name(_reorder_surname_first())))
    )
    name_counts = keyed_credits.groupBy(
        "name_key", col("person").alias("canonical_name")
    ).count()
    canonical_names = dedup_keep_first(
        name_counts, ["name_key"], [desc("count"), desc("canonical_name")]
    ).drop("count")
    namesakes = _find_namesakes(keyed_credits)
    ambiguous_names = namesakes.select(
        "name_key", lit(True).alias("is_divided")
    ).distinct()
    name_lookup = canonical_names.join(ambiguous_names, "name_key", "left")
    enriched = materialize(
        join_skewed(
            keyed_credits, name_lookup, ["name_key"], "left", spread_by=["imdb_id"]
        )
    )
    resolved = _with_namesakes(enriched.filter("is_divided"), namesakes)
    resolved = resolved.unionByName(
        enriched.filter("is_divided IS NULL"), allowMissingColumns=True
    )
    has_name = isnotnull("name_key")
    return resolved.select(
        *credits.columns,
        when(has_name, concat_ws("#", "name_key", "namesake.first_film")).alias(
            "person_id"
        ),
        "canonical_name",
        when(has_name, coalesce("namesake.n_namesakes", lit(1)))
        .cast("int")
        .alias("n_namesakes"),
    )
