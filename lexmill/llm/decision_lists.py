"""Ordered threshold rules, learned by sequential covering.

Rules are grown by information gain and pruned on a holdout set, as in Cohen, "Fast Effective Rule
Induction", 1995.
"""

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Every Nth row of each class is held out from rule growing and used for pruning.
PRUNE_SET_MODULUS = 3


class Condition(NamedTuple):
    """A predicate of the form ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        """Evaluate the condition on a pandas DataFrame, or build it as a Spark expression."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctive rules that flag bad rows. A row that matches no rule is good."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression returning the first matching rule's description, or null."""
        case_expr = when(lit(False), "")
        for rule, description in zip(self.rules, self.describe()):
            case_expr = case_expr.when(_matches_rule(rule, features), description)
        return case_expr

    def describe(self) -> list[str]:
        """Return a human-readable description of each rule."""
        return [" and ".join(map(str, rule)) for rule in self.rules]


def learn_decision_list(
    features: pd.DataFrame,
    is_bad: np.ndarray,
    *,
    min_support: int = 2,
    min_precision: float = 0.7,
) -> DecisionList:
    """Learn rules one at a time, removing covered rows, until no acceptable rule is found.

    A rule must cover at least ``min_support`` bad rows and reach ``min_precision`` both on all
    remaining rows and on the holdout set.
    """
    rules = []
    while is_bad.any() and not is_bad.all():
        rank_in_class = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad))
        holdout = rank_in_class % PRUNE_SET_MODULUS == 0
        rule = _prune_rule(
            _grow_rule(features[~holdout], is_bad[~holdout]),
            features[holdout],
            is_bad[holdout],
        )
        if not rule:
            break
        covered = _matches_rule(rule, features).to_numpy()
        precision = min(
            is_bad[mask].mean() for mask in (covered, covered & holdout) if mask.any()
        )
        if is_bad[covered].sum() < min_support or precision < min_precision:
            break
        rules.append(rule)
        features, is_bad = features[~covered], is_bad[~covered]
    return DecisionList(tuple(rules))


def _matches_rule(
    rule: Sequence[Condition], features: pd.DataFrame | Mapping[str, Column]
):
    return functools.reduce(
        operator.and_, (condition.holds(features) for condition in rule)
    )


def _grow_rule(features: pd.DataFrame, is_bad: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until no good row is covered or no gain remains."""
    rule = ()
    while not is_bad.all():
        splits = (_find_best_split(features[name], is_bad) for name in features)
        gain, _, condition = max(splits, key=operator.itemgetter(0, 1))
        if gain <= 0:
            break
        covered = condition.holds(features).to_numpy()
        rule, features, is_bad = (*rule, condition), features[covered], is_bad[covered]
    return rule


def _find_best_split(
    feature: pd.Series, is_bad: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the gain, relative margin and condition of the best midpoint split."""
    values, codes = np.unique(feature.to_numpy(float), return_inverse=True)
    if len(values) < 2:
        return 0.0, 0.0, None
    n_rows, n_bad = (
        np.cumsum(np.bincount(codes, weights))[:-1] for weights in (None, is_bad)
    )
    n_rows = np.stack([n_rows, len(is_bad) - n_rows])
    n_bad = np.stack([n_bad, is_bad.sum() - n_bad])
    gains = n_bad * np.log(np.maximum(n_bad, 1) / n_rows / is_bad.mean())
    above, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    margin = (values[split_idx + 1] - values[split_idx]) / (values[-1] - values[0])
    threshold = float(values[split_idx : split_idx + 2].mean())
    # The midpoint of two adjacent doubles may round to the upper one, which would shift the split.
    threshold = (
        threshold if threshold < values[split_idx + 1] else float(values[split_idx])
    )
    return (
        gains[above, split_idx],
        margin,
        Condition(feature.name, bool(above), threshold),
    )


def _prune_rule(rule: Rule, features: pd.DataFrame, is_bad: np.ndarray) -> Rule:
    """Return the rule prefix with the fewest holdout errors, preferring the shortest on ties."""

    def score_prefix(length: int) -> int:
        covered = _matches_rule(rule[:length], features).to_numpy()
        return 2 * is_bad[covered].sum() - covered.sum()

    return rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]
