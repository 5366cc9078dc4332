"""Item-group memberships, and a solver for linear systems in which items are coupled by shared groups."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from reelmill.operators.skew import HotKeys, SaltedRows, can_broadcast
from reelmill.workspace import materialize_with_metrics, release_materialized

MAX_SOLVER_STEPS = 1_000


class Memberships(NamedTuple):
    """Distinct ``(item, group)`` rows, prepared for joins on either key.

    Aggregating values from items to groups and joining them back reaches every member of a group at a
    cost linear in the row count, regardless of group size.
    """

    by_item: SaltedRows
    by_group: SaltedRows


@contextmanager
def held_memberships(
    rows: DataFrame, hot_groups: HotKeys | None = None
) -> Iterator[Memberships]:
    """Partition materialized rows once per join key for a whole loop, avoiding two shuffles per iteration."""
    pairs = rows.select("item", "group")
    by_item = SaltedRows(pairs, ["item"], ["group"])
    by_group = SaltedRows(pairs, ["group"], ["item"], hot_groups)
    with by_item.held_in_place(), by_group.held_in_place():
        yield Memberships(by_item, by_group)


def _preconditioned_residual() -> Column:
    return col("residual") / col("diagonal")


def _with_matvec_product(
    state: DataFrame, memberships: Memberships, weights: SaltedRows, n_items: int
) -> DataFrame:
    """Add ``guess_image``, the product of the system matrix and the preconditioned residual."""
    vector = state.select("item", _preconditioned_residual().alias("guess"))
    if can_broadcast(n_items):
        # Broadcast the vector so that each group is summed within its existing partitions.
        member_values = memberships.by_group.rows.join(broadcast(vector), "item")
    else:
        member_values = memberships.by_item.join(vector)
    group_totals = weights.join(
        member_values.groupBy("group").agg(F.sum("guess").alias("total"))
    )
    agg_exprs = [F.sum(col("weight") * col("total")).alias("pull")]
    state_cols = state.columns
    # An item's self-weight (``own_pull``) is constant, so compute it only in the first iteration.
    if "own_pull" not in state_cols:
        agg_exprs = [*agg_exprs, F.sum("weight").alias("own_pull")]
        state_cols = [*state_cols, "own_pull"]
    weighted_sums = (
        memberships.by_group.join(group_totals).groupBy("item").agg(*agg_exprs)
    )
    product = (col("diagonal") + col("own_pull")) * _preconditioned_residual() - col(
        "pull"
    )
    return state.join(weighted_sums, "item").select(
        *state_cols, product.alias("guess_image")
    )


def _update_solution(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    """Apply one conjugate gradient update with step size ``alpha``.

    The new search direction is the preconditioned residual plus ``beta`` times the previous direction.
    """
    direction = _preconditioned_residual() + beta * col("direction")
    direction_product = col("guess_image") + beta * col("direction_image")
    updates = {
        "solution": col("solution") + alpha * direction,
        "residual": col("residual") - alpha * direction_product,
        "direction": direction,
        "direction_image": direction_product,
    }
    return state.withColumns(updates).drop("guess_image")


def solve_linear_system(
    memberships: Memberships, weights: DataFrame, equations: DataFrame
) -> DataFrame:
    """Add the ``solution`` of a symmetric positive definite system that has one equation per item::

        diagonal * x - sum over the item's groups of (weight * sum of the other members' x) = target

    ``weights`` maps each ``group`` to its ``weight``. The result satisfies each equation to within its
    ``tolerance``. Uses the conjugate gradient variant of Chronopoulos and Gear (1989), whose two inner
    products per iteration are collected as metrics while the state is materialized.
    """
    residual = col("residual")
    preconditioned = _preconditioned_residual()
    zero = lit(0.0)
    n_items = equations.count()
    state = equations.select(
        "item", "diagonal", "tolerance", col("target").alias("residual")
    ).withColumns({"solution": zero, "direction": zero, "direction_image": zero})
    partitioned_weights = SaltedRows(
        weights.select("group", "weight"), ["group"], hot=[]
    )
    rho = float("inf")
    alpha = 1.0
    previous_state = state
    with partitioned_weights.held_in_place():
        for _ in range(MAX_SOLVER_STEPS):
            if state.filter(F.abs(residual) > col("tolerance")).isEmpty():
                return equations.join(state.select("item", "solution"), "item")
            state, metrics = materialize_with_metrics(
                _with_matvec_product(state, memberships, partitioned_weights, n_items),
                size=F.sum(residual * preconditioned),
                curvature=F.sum(col("guess_image") * preconditioned),
            )
            release_materialized(previous_state)
            previous_state = state
            beta, rho = metrics["size"] / rho, metrics["size"]
            alpha = rho / (metrics["curvature"] - beta * rho / alpha)
            state = _update_solution(state, beta, alpha)
    raise RuntimeError(
        f"No solution within the tolerance after {MAX_SOLVER_STEPS} steps"
    )
