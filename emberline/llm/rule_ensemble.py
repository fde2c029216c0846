"""Sparse rule ensembles (Friedman and Popescu, 2008): the paths of boosted trees, weighted by a lasso."""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from emberline.llm.lasso import fit_lasso, logistic


class Condition(NamedTuple):
    """A statistic is above a threshold, or is not."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Log odds as an intercept plus the weights of the rules whose conditions all hold."""

    intercept: float
    rules: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """The probability of label 1, as a built-in expression over a struct of statistics."""
        margin = lit(self.intercept)
        for rule, weight in self.rules.items():
            applies = reduce(
                operator.and_,
                (
                    condition.holds(statistics[condition.statistic])
                    for condition in rule
                ),
            )
            margin += when(applies, weight).otherwise(0.0)
        return 1 / (1 + exp(-margin))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules.items()
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    seed: int = 0,
) -> RuleEnsemble:
    """Learn labels of 0 and 1. The penalty grows with a rule's length and with the root of the sample size."""
    by_cover: dict[bytes, tuple[Rule, np.ndarray]] = {}
    for rule in sorted(
        dict.fromkeys(
            _generate_candidate_rules(statistics, labels, trees, depth, seed)
        ),
        key=len,
    ):
        cover = _rule_mask(rule, statistics)
        by_cover.setdefault(np.packbits(cover).tobytes(), (rule, cover))
    rules = [rule for rule, _ in by_cover.values()]
    covers = (
        np.array([cover for _, cover in by_cover.values()], bool)
        .reshape(len(rules), len(labels))
        .T
    )
    penalties = (
        0.03
        * np.sqrt(len(labels))
        * (1 + 0.1 * np.array([len(rule) for rule in rules]))
    )
    intercept, weights = fit_lasso(covers, labels, penalties)
    strongest_first = np.argsort(-np.abs(weights), kind="stable")[
        : np.count_nonzero(np.abs(weights) > 1e-3)
    ]
    return RuleEnsemble(
        intercept, {rules[place]: float(weights[place]) for place in strongest_first}
    )


def _rule_mask(rule: Rule, statistics: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(
        operator.and_,
        (condition.holds(statistics[condition.statistic]) for condition in rule),
    )


def _generate_candidate_rules(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int,
    depth: int,
    seed: int,
) -> Iterator[Rule]:
    """The path to every node of gradient-boosted trees. Each sees part of the rows and statistics, for variety."""
    if len(np.unique(labels)) < 2:
        return
    random = np.random.default_rng(seed)
    margins = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(trees):
        rows = random.permutation(len(labels))[: max(200, len(labels) // 4)]
        names = random.permutation(list(statistics))[
            : len(statistics) // 2 + 1
        ].tolist()
        chances = logistic(margins)
        residuals = labels - chances
        curvatures = chances * (1 - chances)
        nodes: list[tuple[Rule, np.ndarray]] = [((), rows)]
        while nodes:
            path, rows = nodes.pop()
            split = (
                _best_split(statistics, names, rows, residuals)
                if len(path) < depth
                else None
            )
            if path:
                yield tuple(sorted(path))
            if split:
                sides = (split, split._replace(above=False))
                nodes += [
                    ((*path, side), rows[side.holds(statistics[side.statistic][rows])])
                    for side in sides
                ]
            elif path:
                margins[_rule_mask(path, statistics)] += (
                    0.1 * residuals[rows].sum() / (curvatures[rows].sum() + 1)
                )


def _best_split(
    statistics: dict[str, np.ndarray],
    names: Sequence[str],
    rows: np.ndarray,
    residuals: np.ndarray,
) -> Condition | None:
    """The cut, midway between two values, that removes the most squared error; None if none removes enough."""
    centred = residuals[rows] - residuals[rows].mean()
    best = None
    best_gain = max(1e-6, 0.005 * np.square(centred).sum())
    below = np.arange(1, len(rows))
    for name in names if len(rows) > 1 else ():
        order = np.argsort(statistics[name][rows], kind="stable")
        values = statistics[name][rows][order]
        gains = (
            np.square(np.cumsum(centred[order])[:-1])
            * len(rows)
            / (below * (len(rows) - below))
        )
        gains[values[:-1] == values[1:]] = 0
        if gains[cut := gains.argmax()] > best_gain:
            middle = min(
                (values[cut] + values[cut + 1]) / 2,
                np.nextafter(values[cut + 1], -np.inf),
            )
            best = Condition(name, True, float(middle))
            best_gain = gains[cut]
    return best
