"""Tests for merging name variants and disambiguating namesakes. All names and misspellings are synthetic."""

import random

import pytest

from reelmill.operators import overlap
from reelmill.plans.people.identity import _cluster_careers, resolve_people
from reelmill.plans.people.queries import resolve_crew_names
from tests.support import create_df

# One (year, director, cast) tuple per film.
FILMS = [
    *[(2000, "Dora Dunmore", ["Renée Castellan", "Marta Holloway", "Jon Ash"])] * 4,
    (2000, "Dora Dunmore", ["Castellan, Renée", "M. Holloway", "Jon Ashe"]),
    (2001, "Egon Elmwood", ["RENEE CASTELLAN"]),
    (2002, "Fritz Fairlie", ["Renée Castella"]),
    (2002, "Olga Oakes", ["Jan Ash"]),
    *[(2003, "Gus Greenbank", ["Peter Lindqvist"])] * 2,
    *[(2003, "Gus Greenbank", ["Peter Lindquist"])] * 2,
    (2003, "Pia Pinewood", ["First Billed", "Sonja Bergstrom", "Last Billed"]),
    (2003, "Quin Quarry", ["Top Star", "Sonia Bergstrom", "Last Billed"]),
    *[(2004, "Hugo Hartwell", ["Maria Santorini"])] * 5,
    *[(2004, "Ines Ironside", ["Mario Santorini"])] * 4,
    (2005, "Dora Dunmore", ["Marta Holloway", "Marty Holloway"]),
    *[(1985, "Karl Kestrel", ["Walter Namesake"])] * 3,
    (1986, "Lena Larkspur", ["Walter Namesake"]),
    (1995, "Lena Larkspur", ["Walter Namesake"]),
    (1996, "Nils Nettle", ["Walter Namesake"]),
    (None, "Mona Marigold", ["Walter Namesake", "Una Undated"]),
    (1925, "Rolf Rowan", ["Vera Longstay"]),
    (1990, "Sara Sorrel", ["Vera Longstay"]),
]
CREDITS = [
    (f"tt{film_index:02d}", role, person, year)
    for film_index, (year, director, cast) in enumerate(FILMS)
    for role, people in (("director", [director]), ("starring", cast))
    for person in people
]


def test_crew_resolution_outperforms_exact_name_matching(spark, data_dir):
    linked_pdf = (
        resolve_crew_names(spark, data_dir)
        .toArrow()
        .to_pandas()
        .dropna(subset=["link_no", "person"])
    )

    def score_clusters(cluster_col: str) -> tuple[float, float]:
        """Return B-cubed precision and recall, using each credit's linked page as ground truth."""
        groupings = ([cluster_col, "link_no"], cluster_col, "link_no")
        n_overlap, n_predicted, n_actual = (
            linked_pdf.groupby(by).link_no.transform("size") for by in groupings
        )
        return (n_overlap / n_predicted).mean(), (n_overlap / n_actual).mean()

    (precision, recall), (baseline_precision, baseline_recall) = score_clusters(
        "person_id"
    ), score_clusters("person")
    assert precision > baseline_precision and recall > baseline_recall


def test_large_teams_split_namesakes_and_merge_name_variants(spark):
    team_size = overlap.LARGE_GROUP + 1
    teams = "aaabbbccc"
    names = {
        team: [random.Random(f"{team}{n}").randbytes(6).hex() for n in range(team_size)]
        for team in set(teams)
    }
    credits = [
        (f"tt{film}", "starring", person, 2000)
        for film, team in enumerate(teams)
        for person in ("Jon Ashe" if film % 3 == 2 else "Jon Ash", *names[team])
    ]
    resolved_df = resolve_people(
        create_df(
            spark, credits, "imdb_id string, role string, person string, year int"
        )
    )
    jon_df = resolved_df.where("person LIKE 'Jon %'").select(
        "imdb_id", "person_id", "n_namesakes"
    )
    assert sorted(jon_df.collect()) == [
        (f"tt{film}", f"jonash#tt{film - film % 3}", 3) for film in range(len(teams))
    ]


def test_career_clusters_are_independent_of_large_group_threshold(spark, monkeypatch):
    rng = random.Random(0)
    films_by_name = {
        f"random{n}": rng.sample(range(100, 140), rng.randint(2, 6)) for n in range(70)
    }
    # Three teams share only one name. Each team's first member has too many credits to be paired with that name.
    films_by_name["shared"] = range(6)
    for team in range(3):
        films_by_name |= {f"team{team}-{n}": [2 * team, 2 * team + 1] for n in range(8)}
        films_by_name[f"team{team}-0"] += range(
            1000 * (team + 1), 1000 * (team + 1) + 20
        )
    rows = [
        (name, f"tt{film}") for name, films in films_by_name.items() for film in films
    ]
    credits_df = create_df(spark, rows, "family string, imdb_id string")

    def get_clusters(threshold: int) -> set[frozenset]:
        monkeypatch.setattr(overlap, "LARGE_GROUP", threshold)
        clustered = _cluster_careers(credits_df).collect()
        return {
            frozenset(row[:2] for row in clustered if row.career == member.career)
            for member in clustered
        }

    pairwise_clusters = get_clusters(len(films_by_name))
    assert sum(name == "shared" for name, _ in map(min, pairwise_clusters)) == 3
    assert get_clusters(7) == pairwise_clusters


def test_unambiguous_credits_skip_variant_and_namesake_steps(spark, stored_steps):
    resolve_people(
        create_df(
            spark, CREDITS, "imdb_id string, role string, person string, year int"
        )
    )
    assert (
        sum(
            "person" in step.types and step.n_rows == len(CREDITS)
            for step in stored_steps
        )
        <= 4
    )


@pytest.fixture(scope="module")
def resolved(spark, as_if_large) -> list:
    return resolve_people(
        create_df(
            spark, CREDITS, "imdb_id string, role string, person string, year int"
        )
    ).collect()


def get_resolved_people(rows: list, *names: str) -> set[tuple]:
    return {
        (row.person_id, row.canonical_name, row.n_namesakes)
        for row in rows
        if row.person in names
    }


def test_preserves_each_credit_exactly_once(resolved):
    assert sorted(row[:3] for row in resolved) == sorted(
        credit[:3] for credit in CREDITS
    )


def test_merges_case_accent_word_order_and_typo_variants(resolved):
    names = ("Renée Castellan", "RENEE CASTELLAN", "Castellan, Renée", "Renée Castella")
    assert get_resolved_people(resolved, *names) == {
        ("reneecastellan", "Renée Castellan", 1)
    }


@pytest.mark.parametrize(
    "names",
    [
        ("Peter Lindqvist", "Peter Lindquist"),
        ("Sonja Bergstrom", "Sonia Bergstrom"),
        ("Jon Ash", "Jon Ashe"),
        ("Marta Holloway", "M. Holloway"),
    ],
    ids=["equally_frequent", "last_billed_collaborator", "short", "abbreviated"],
)
def test_merges_name_variants_with_shared_collaborator(resolved, names):
    assert len(get_resolved_people(resolved, *names)) == 1


def test_does_not_merge_similar_names_in_same_cast_or_without_shared_collaborator(
    resolved,
):
    assert len(get_resolved_people(resolved, "Maria Santorini", "Mario Santorini")) == 2
    assert len(get_resolved_people(resolved, "Jon Ash", "Jan Ash")) == 2
    assert len(get_resolved_people(resolved, "Marta Holloway", "Marty Holloway")) == 2


def test_splits_namesakes_on_disjoint_teams_but_not_career_gaps(resolved):
    walter_rows = [
        row
        for row in sorted(resolved, key=lambda row: row.imdb_id)
        if row.person == "Walter Namesake"
    ]
    first_id, second_id = (
        f"walternamesake#{walter_rows[index].imdb_id}" for index in (0, 3)
    )
    assert [row.person_id for row in walter_rows] == [first_id] * 3 + [
        second_id
    ] * 3 + [first_id]
    assert {row.n_namesakes for row in walter_rows} == {2}
    assert get_resolved_people(resolved, "Vera Longstay") == {
        ("veralongstay", "Vera Longstay", 1)
    }
    assert get_resolved_people(resolved, "Una Undated") == {
        ("unaundated", "Una Undated", 1)
    }
