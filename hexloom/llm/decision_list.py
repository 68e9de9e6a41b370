"""Learn an ordered list of threshold rules by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = Sequence[Condition]


@dataclass(frozen=True)
class DecisionList:
    """Rules evaluated in order, each a conjunction of conditions. Rows that match no rule get the default class."""

    rules: Sequence[Rule]

    @classmethod
    def learn(
        cls,
        features: pd.DataFrame,
        target: pd.Series,
        min_support: int = 2,
        seed: int = 0,
    ) -> DecisionList:
        """Learn rules that cover the rows where ``target`` is true.

        Each rule is grown on two thirds of the uncovered rows and pruned on the held-out third. Learning stops when a
        rule covers fewer than ``min_support`` positives or its holdout precision is at most 50%.
        """
        rng, rules = np.random.default_rng(seed), []
        while target.sum() >= min_support:
            rank_in_class = (
                pd.Series(rng.random(len(target)), target.index).groupby(target).rank()
            )
            is_holdout = rank_in_class % 3 == 0
            rule = _prune(
                _grow(features[~is_holdout], target[~is_holdout]),
                features[is_holdout],
                target[is_holdout],
            )
            if not rule:
                break
            covered = _covers(rule, features)
            if (
                target[covered].sum() < min_support
                or target[covered & is_holdout].mean() <= 0.5
            ):
                break
            rules.append(rule)
            features = features[~covered]
            target = target[~covered]
        return cls(rules)

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a single CASE expression that returns the text of the first matching rule, or null if none matches."""
        case_expr = F
        for rule in self.rules:
            case_expr = case_expr.when(
                _covers(rule, features), " AND ".join(map(str, rule))
            )
        return case_expr if self.rules else F.lit(None).cast("string")


def _covers(
    rule: Rule, features: pd.DataFrame | Mapping[str, Column]
) -> pd.Series | Column:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _grow(features: pd.DataFrame, target: pd.Series) -> Rule:
    """Greedily add conditions by information gain until only positives are covered or no gain remains."""
    rule = []
    while not target.all():
        gain, _, condition = max(
            _best_conditions(features, target.to_numpy()), default=(0, 0, None)
        )
        if gain <= 1e-9:
            break
        rule.append(condition)
        covered = condition.holds(features)
        features = features[covered]
        target = target[covered]
    return rule


def _best_conditions(
    features: pd.DataFrame, target: np.ndarray
) -> Iterator[tuple[float, float, Condition]]:
    """Yield (gain, relative gap, condition) for the best split per feature and direction. The gap breaks ties."""
    for name, column in features.items():
        values, value_indices = np.unique(column.to_numpy(), return_inverse=True)
        if len(values) < 2:
            continue
        cum_positives = np.cumsum(np.bincount(value_indices, target))[:-1]
        cum_rows = np.cumsum(np.bincount(value_indices))[:-1]
        for above, positives, covered in (
            (False, cum_positives, cum_rows),
            (True, target.sum() - cum_positives, len(target) - cum_rows),
        ):
            gains = positives * np.log2(
                np.maximum(positives, 1) / covered / target.mean()
            )
            low, high = values[gains.argmax() :][:2].tolist()
            yield gains.max(), (high - low) / (abs(high) + abs(low)), Condition(
                name, above, (low + high) / 2
            )


def _prune(rule: Rule, features: pd.DataFrame, target: pd.Series) -> Rule:
    """Return the shortest prefix of the rule that minimizes errors on the holdout set."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return min(
        prefixes,
        key=lambda prefix: (_covers(prefix, features) != target).sum(),
        default=[],
    )
