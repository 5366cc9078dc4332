"""A sparse ensemble of interpretable rules (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: every root-to-node path is a conjunction of threshold conditions.
L1-regularised logistic regression selects a subset, which is compiled into a single Spark column expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, inf, sqrt
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

# Subsample rows and features for each tree so that the trees generate diverse rules.
TREE_ROW_FRACTION = 0.7
MAX_TREE_ROWS = 4_000
TREE_FEATURE_FRACTION = 0.5
LEARNING_RATE = 0.1

MAX_NEWTON_STEPS = 60
SWEEPS_PER_STEP = 30
RULES_ADMITTED_PER_STEP = 10
CONVERGENCE_TOLERANCE = 1e-7


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a Spark struct column or a NumPy record array."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a column expression over a struct of features."""
        terms = (
            when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        sorted_weights = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rule_lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_weights
        ]
        return "\n".join([f"{self.intercept:+.2f} always", *rule_lines])


def _find_best_split(
    features: np.ndarray, targets: np.ndarray, feature_names: Sequence[str]
) -> tuple[str, float] | None:
    """Return the feature and threshold that most reduce the squared error, or None if no split reduces it.

    The threshold is the midpoint of two adjacent feature values.
    """
    best_split = None
    best_gain = CONVERGENCE_TOLERANCE
    n_below = np.arange(1, len(targets))
    for name in feature_names:
        order = np.argsort(features[name], kind="stable")
        values = features[name][order]
        centered_cumsum = np.cumsum(targets[order] - targets.mean())[:-1]
        gains = (
            (np.diff(values) > 0)
            * centered_cumsum**2
            * len(targets)
            / (n_below * n_below[::-1])
        )
        if gains.max(initial=0) > best_gain:
            split_idx = gains.argmax()
            best_split = (name, float(values[split_idx : split_idx + 2].mean()))
            best_gain = gains[split_idx]
    return best_split


def _iter_tree_paths(
    features: np.ndarray,
    targets: np.ndarray,
    feature_names: Sequence[str],
    depth: int,
    path: Rule = (),
) -> Iterator[tuple[Rule, float]]:
    """Grow a regression tree, yielding each node's path and the change in prediction relative to its parent."""
    if (
        depth == 0
        or (split := _find_best_split(features, targets, feature_names)) is None
    ):
        return
    for above in (False, True):
        condition = Condition(split[0], above, split[1])
        node_mask = condition.holds(features)
        if node_mask.any():
            rule = (
                *(ancestor for ancestor in path if ancestor[:2] != condition[:2]),
                condition,
            )
            yield rule, targets[node_mask].mean() - targets.mean()
            yield from _iter_tree_paths(
                features[node_mask], targets[node_mask], feature_names, depth - 1, rule
            )


def generate_candidate_rules(
    features: np.ndarray, labels: np.ndarray, n_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    """Extract candidate rules from the paths of boosted trees of varying depth.

    Rules that produce the same split of the rows are deduplicated, keeping the shortest.
    """
    rng = np.random.default_rng(seed)
    feature_names = features.dtype.names
    residuals, rules = labels - labels.mean(), []
    for tree_idx in range(n_trees):
        row_indices = rng.choice(
            len(labels),
            min(ceil(TREE_ROW_FRACTION * len(labels)), MAX_TREE_ROWS),
            replace=False,
        )
        sampled_names = rng.choice(
            feature_names,
            ceil(TREE_FEATURE_FRACTION * len(feature_names)),
            replace=False,
        ).tolist()
        for rule, delta in _iter_tree_paths(
            features[row_indices],
            residuals[row_indices],
            sampled_names,
            max_depth - tree_idx % max_depth,
        ):
            residuals -= LEARNING_RATE * delta * evaluate_rule(rule, features)
            rules.append(rule)
    unique_rules = {}
    for rule in sorted(rules, key=len):
        rule_mask = evaluate_rule(rule, features)
        unique_rules.setdefault(np.packbits(rule_mask ^ rule_mask[0]).tobytes(), rule)
    return list(unique_rules.values())


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic around ``weights`` by coordinate descent with soft thresholding."""
    gradient = gradient.copy()
    weights = weights.copy()
    for _ in range(SWEEPS_PER_STEP):
        for j, curvature in enumerate(hessian.diagonal() + CONVERGENCE_TOLERANCE):
            rho = weights[j] * curvature - gradient[j]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[j], 0) / curvature
            gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
    return weights


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and weights that minimise the mean log loss plus ``penalty`` times the weights' L1 norm.

    ``rule_matrix`` has one boolean row per rule. Proximal Newton steps run on an active set: the rules with
    nonzero weights, plus a few with the largest violations of the KKT optimality conditions.
    """
    design_matrix = np.vstack([np.ones(len(labels), bool), rule_matrix])
    penalties = np.append(0, np.full(len(rule_matrix), penalty))
    weights = np.zeros(len(design_matrix))

    def log_odds(coefs: np.ndarray) -> np.ndarray:
        return coefs[coefs != 0] @ design_matrix[coefs != 0]

    def compute_loss(coefs: np.ndarray) -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * log_odds(coefs)
        ).mean() + penalties @ np.abs(coefs)

    for _ in range(MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -log_odds(weights)))
        gradient = np.einsum("ij,j->i", design_matrix, probs - labels) / len(labels)
        violations = np.where(weights == 0, np.abs(gradient) - penalties, 0)
        candidates = np.argsort(-violations, kind="stable")[:RULES_ADMITTED_PER_STEP]
        active_set = np.unique(
            [0, *np.flatnonzero(weights), *candidates[violations[candidates] > 0]]
        )
        scaled_design = design_matrix[active_set] * np.sqrt(
            probs * (1 - probs) / len(labels)
        )
        new_weights = weights.copy()
        prev_loss = compute_loss(weights)
        new_weights[active_set] = _coordinate_descent(
            scaled_design @ scaled_design.T,
            gradient[active_set],
            weights[active_set],
            penalties[active_set],
        )
        while (
            new_loss := compute_loss(new_weights)
        ) > prev_loss + CONVERGENCE_TOLERANCE:
            new_weights = (new_weights + weights) / 2
        weights = new_weights
        if prev_loss - new_loss < CONVERGENCE_TOLERANCE:
            break
    return weights


def fit_rule_ensemble(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 90,
    max_depth: int = 3,
    sparsity: float = 0.04,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to a record array of features and 0/1 labels, with L1 penalty ``sparsity / sqrt(n_rows)``.

    If no label is 0 (including empty input), the model always predicts 1. If all labels are 0, it always predicts 0.
    """
    if labels.all() or not labels.any():
        return RuleEnsemble(inf if labels.all() else -inf, {})
    rules = generate_candidate_rules(features, labels, n_trees, max_depth, seed)
    rule_matrix = np.array(
        [evaluate_rule(rule, features) for rule in rules], bool
    ).reshape(len(rules), len(labels))
    intercept, *weights = fit_lasso_logistic(
        rule_matrix, labels, sparsity / sqrt(len(labels))
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )
