"""A sparse, interpretable rule ensemble (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow boosted trees generate one candidate rule per root-to-node path. L1-regularized (lasso) logistic regression
then selects a small subset. Fitting runs on a bounded sample; the fitted model is a plain column expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_BINS = 64
_MIN_LEAF_ROWS = 3
_LEARNING_RATE = 0.2
_LASSO_SWEEPS, _LASSO_TOLERANCE = 200, 1e-4


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on ``features``, either a struct column or a mapping of names to arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        terms = (
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f} always", *rules])


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 0.04,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels, with an L1 penalty of ``l1_penalty * sqrt(len(labels))`` on the log likelihood.

    Unless both classes are present, the model has no rules and predicts the Laplace-smoothed rate of label 1.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules = (
        _fit_tree_paths(features, labels, prior, n_trees, max_depth)
        if 0 < labels.sum() < len(labels)
        else []
    )
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask = {}
    for rule in sorted(rules, key=len):
        rules_by_mask.setdefault(_evaluate_rule(rule, features).tobytes(), rule)
    if not rules_by_mask:
        return RuleEnsemble(prior, {})
    rule_matrix = np.array([np.frombuffer(mask, bool) for mask in rules_by_mask])
    intercept, weights = _fit_lasso(
        rule_matrix, labels, prior, l1_penalty * np.sqrt(len(labels))
    )
    return RuleEnsemble(
        intercept,
        {
            rule: float(weight)
            for rule, weight in zip(rules_by_mask.values(), weights)
            if weight
        },
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _fit_tree_paths(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
) -> list[Rule]:
    """Fit Newton-boosted trees, each on a random half of the features, and return their root-to-node paths."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    rng = np.random.default_rng(0)
    margins = np.full(len(labels), prior)
    paths = []

    def grow_tree(
        rows: np.ndarray, path: Rule, feature_names: Sequence[str]
    ) -> Iterator[Rule]:
        probs = _sigmoid(margins[rows])
        residuals = labels[rows] - probs
        hessians = probs * (1 - probs)
        splits = [
            (*_find_best_split(bins[name][rows], residuals, hessians), name)
            for name in feature_names
            if len(path) < max_depth
        ]
        gain, split_bin, name = max(splits, default=(0, 0, ""))
        if gain <= 0:
            margins[rows] += _LEARNING_RATE * residuals.sum() / (hessians.sum() + 1)
            return
        for above in (False, True):
            child_path = (
                *path,
                Condition(name, above, float(thresholds[name][split_bin])),
            )
            yield child_path
            yield from grow_tree(
                rows[(bins[name][rows] > split_bin) == above], child_path, feature_names
            )

    for _ in range(n_trees):
        feature_names = rng.permutation(list(features))[
            : -(-len(features) // 2)
        ].tolist()
        paths += grow_tree(np.arange(len(labels)), (), feature_names)
    return paths


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, taken at quantiles and at the widest gaps."""
    distinct = np.unique(values)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.linspace(0, 1, _BINS), method="lower")
    )
    lower_indices = np.union1d(
        quantile_indices, np.argsort(np.diff(distinct))[-_BINS // 8 :]
    )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the gain of the best split on one feature and the last bin of its left child."""
    cum_count, cum_residual, cum_hessian = (
        np.cumsum(np.bincount(bins, values)) for values in (None, residuals, hessians)
    )
    gains = cum_residual**2 / (cum_hessian + 1) + (
        cum_residual[-1] - cum_residual
    ) ** 2 / (cum_hessian[-1] - cum_hessian + 1)
    gains = np.where(
        np.minimum(cum_count, len(bins) - cum_count) >= _MIN_LEAF_ROWS,
        gains - gains[-1],
        0,
    )
    return float(gains.max()), int(gains.argmax())


def _fit_lasso(
    rule_matrix: np.ndarray, labels: np.ndarray, intercept: float, l1_penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the lasso by coordinate descent with soft thresholding, grouping rows that match the same rules."""
    _, unique_indices, group_ids = np.unique(
        np.packbits(rule_matrix, axis=0), axis=1, return_index=True, return_inverse=True
    )
    rule_matrix = rule_matrix[:, unique_indices]
    group_sizes = np.bincount(group_ids.ravel())
    positives = np.bincount(group_ids.ravel(), labels)
    weights = np.zeros(len(rule_matrix))
    margins = np.full(len(group_sizes), intercept)
    for _ in range(_LASSO_SWEEPS):
        prev_weights = weights.copy()
        abs_gradients = np.abs(
            rule_matrix @ (positives - group_sizes * _sigmoid(margins))
        )
        active = np.flatnonzero((weights != 0) | (abs_gradients > l1_penalty))
        for rule in active[np.argsort(-abs_gradients[active], kind="stable")]:
            probs = _sigmoid(margins)
            residuals = positives - group_sizes * probs
            hessians = group_sizes * probs * (1 - probs) + 1e-9
            # Update the intercept with each weight; otherwise rules that match most rows converge slowly.
            mean = hessians @ rule_matrix[rule] / hessians.sum()
            centred = rule_matrix[rule] - mean
            rule_hessian = hessians @ centred**2
            rho = residuals @ centred + rule_hessian * weights[rule]
            weight_step = np.clip(
                np.sign(rho) * max(abs(rho) - l1_penalty, 0) / rule_hessian
                - weights[rule],
                -1,
                1,
            )
            intercept_step = (
                np.clip(residuals.sum() / hessians.sum(), -1, 1) - weight_step * mean
            )
            weights[rule] += weight_step
            intercept += intercept_step
            margins += weight_step * rule_matrix[rule] + intercept_step
        if np.abs(weights - prev_weights).max() < _LASSO_TOLERANCE:
            break
    return float(intercept), weights
