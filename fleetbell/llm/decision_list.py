"""Learn an ordered list of threshold rules by sequential covering and compile it to a Spark expression.

Follows Cohen, "Fast Effective Rule Induction" (1995): grow a conjunction by information gain on two thirds of
the examples, prune it on the remaining third, remove the examples it covers, and repeat.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PRECISION = 0.8
MIN_COVERED = 2
# A rule must also cover this fraction of all positive examples, to avoid overfitting noise in large samples.
MIN_COVERED_SHARE = 0.005


class Condition(NamedTuple):
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Conjunction = tuple[Condition, ...]


def evaluate_rule(
    rule: Conjunction, features: pd.DataFrame | Mapping[str, Column]
) -> pd.Series | Column:
    """Return whether all conditions hold, as a pandas boolean mask or a Spark expression."""
    predicates = (
        (operator.gt if above else operator.le)(features[name], threshold)
        for name, above, threshold in rule
    )
    return reduce(operator.and_, predicates)


def first_matching_rule(
    rules: Sequence[Conjunction], features: Mapping[str, Column]
) -> Column:
    """Return the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            evaluate_rule(rule, features), " AND ".join(map(str, rule))
        )
    return case_expr


def learn_rules(
    features: pd.DataFrame, labels: pd.Series, min_precision: float = MIN_PRECISION
) -> list[Conjunction]:
    """Learn rules for the positive class until the next rule's coverage or precision is too low.

    Row order should be independent of the values. Returns no rules unless both classes are present.
    """
    rules = []
    min_covered = max(MIN_COVERED, MIN_COVERED_SHARE * labels.sum())
    while labels.any() and not labels.all():
        is_holdout = labels.groupby(labels).cumcount() % 3 == 2
        candidate = _grow_rule(features[~is_holdout], labels[~is_holdout])
        if not candidate:
            break
        rule = _prune_rule(candidate, features[is_holdout], labels[is_holdout])
        covered = evaluate_rule(rule, features)
        if (
            labels[covered].sum() < min_covered
            or labels[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        features = features[~covered]
        labels = labels[~covered]
    return rules


def _grow_rule(features: pd.DataFrame, labels: pd.Series) -> Conjunction:
    rule = ()
    while not labels.all():
        splits = [
            split
            for name in features
            for split in _find_best_splits(
                name, features[name].to_numpy(), labels.to_numpy()
            )
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        rule += (condition,)
        covered = evaluate_rule((condition,), features)
        features, labels = features[covered], labels[covered]
    return rule


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return ``(gain, margin, condition)`` for the best threshold in each direction. The margin breaks ties in gain."""
    unique_values, value_ids = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.bincount(value_ids).cumsum()[:-1]
    positives_below = np.bincount(value_ids, labels).cumsum()[:-1]
    sides = {
        False: (rows_below, positives_below),
        True: (len(values) - rows_below, labels.sum() - positives_below),
    }
    splits = []
    for above, (n_rows, n_positive) in sides.items():
        gains = n_positive * np.log2(np.maximum(n_positive, 1) / n_rows / labels.mean())
        low, high = unique_values[gains.argmax() :][:2]
        margin = (high - low) / (abs(high) + abs(low))
        splits.append(
            (
                round(gains.max(), 9),
                margin,
                Condition(feature, above, float(low + high) / 2),
            )
        )
    return splits


def _prune_rule(
    rule: Conjunction, features: pd.DataFrame, labels: pd.Series
) -> Conjunction:
    """Return the rule prefix that is most accurate on held-out examples, preferring the shortest on ties."""

    def score_prefix(prefix: Conjunction) -> int:
        covered = labels[evaluate_rule(prefix, features)]
        return 2 * covered.sum() - len(covered)

    return max((rule[:size] for size in range(1, len(rule) + 1)), key=score_prefix)
