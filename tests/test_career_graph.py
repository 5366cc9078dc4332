"""Performance tests for career clustering and fuzzy name matching. All names are synthetic."""

from itertools import permutations, product

import pytest

from reelmill.operators import near_text
from reelmill.plans.people.identity import _cluster_careers
from tests.support import assert_same_rows, create_df, get_query_plan
from tests.test_joins_and_graphs import edit_distance


def test_recurring_team_edge_count_is_bounded_by_team_size(spark, stored_steps):
    # Each member skips one film, so no single collaborator links all the others.
    rows = [
        (f"name{member}", f"tt{film}")
        for member, film in product(range(8), range(20))
        if member != film
    ]
    actual = _cluster_careers(
        create_df(spark, rows, "family string, imdb_id string")
    ).collect()
    assert sorted(row[:2] for row in actual) == sorted(rows)
    assert (
        len({row.career for row in actual})
        == len({(row.family, row.career) for row in actual})
        == 8
    )
    assert (
        max(step.n_rows for step in stored_steps if list(step.types) == ["a", "b"]) <= 8
    )


@pytest.mark.parametrize("max_segments", [2, 64])
def test_one_edit_self_join_reuses_shuffle(spark, monkeypatch, max_segments):
    monkeypatch.setattr(near_text, "MAX_SEGMENTS", max_segments)
    texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("a\U00020000", repeat=length)
    ]
    pairs_df = near_text.find_pairs_within_one_edit(
        create_df(spark, [(text,) for text in [*texts, *texts, None]], "a string"), "b"
    )
    assert_same_rows(
        pairs_df.collect(),
        [(a, b, 1) for a, b in permutations(texts, 2) if edit_distance(a, b) == 1],
    )
    assert "ReusedExchange" in get_query_plan(pairs_df)
