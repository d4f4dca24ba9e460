"""Learn a decision list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples not covered by earlier rules, adding one condition
at a time by FOIL gain, and pruned on the remaining third. See Cohen, "Fast Effective Rule
Induction" (1995).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

_MAX_CONDITIONS = 4
_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """The predicate ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the predicate on a NumPy array or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for first, *rest in rules:
        predicate = first.holds(col(first.statistic))
        for condition in rest:
            predicate &= condition.holds(col(condition.statistic))
        case_expr = case_expr.when(predicate, " and ".join(map(str, (first, *rest))))
    return case_expr


def _coverage_mask(rule: Rule, examples: np.ndarray) -> np.ndarray:
    return np.all(
        [condition.holds(examples[condition.statistic]) for condition in rule], axis=0
    )


def _find_best_condition(
    examples: np.ndarray, statistics: Sequence[str]
) -> Condition | None:
    """Find the condition with the highest FOIL gain, splitting midway between observed values."""
    best_condition, best_gain = None, 1e-9
    for name in statistics:
        values, inverse = np.unique(examples[name], return_inverse=True)
        cum_pos = np.bincount(inverse, examples["target"]).cumsum()
        totals = np.bincount(inverse).cumsum()
        sides = {
            True: (cum_pos[-1] - cum_pos, totals[-1] - totals),
            False: (cum_pos, totals),
        }
        for above, (true_pos, covered) in sides.items():
            lift = (
                np.maximum(true_pos, 1)
                / np.maximum(covered, 1)
                * totals[-1]
                / cum_pos[-1]
            )
            gains = true_pos * np.log2(lift)
            if gains[split := gains.argmax()] > best_gain:
                best_condition = Condition(
                    name, above, float(values[split : split + 2].mean())
                )
                best_gain = gains[split]
    return best_condition


def _grow_rule(examples: np.ndarray, statistics: Sequence[str]) -> Rule:
    rule: Rule = ()
    while len(rule) < _MAX_CONDITIONS and examples["target"].any():
        if (condition := _find_best_condition(examples, statistics)) is None:
            break
        rule += (condition,)
        examples = examples[_coverage_mask(rule, examples)]
    return rule


def _prune_rule(rule: Rule, examples: np.ndarray) -> Rule:
    """Return the prefix of ``rule`` that maximizes true positives minus false positives.

    Ties go to the shortest prefix that covers a row, unless a tied prefix covers no rows, in which
    case the full rule is kept.
    """

    def score_prefix(length: int) -> tuple[int, int]:
        targets = examples["target"][_coverage_mask(rule[:length], examples)]
        return 2 * targets.sum() - len(targets), -length if len(targets) else length

    return rule[: max(range(1, len(rule) + 1), key=score_prefix)]


def learn_rules(
    rows: Sequence[tuple],
    statistics: Sequence[str],
    *,
    min_precision: float = 0.9,
    min_support: int = 2,
    min_share: float = 0.002,
) -> list[Rule]:
    """Learn rules that match the positive ``rows`` (``statistics`` values, then a boolean label).

    A rule is accepted if its precision on the remaining rows is at least ``min_precision``, and its
    true positives amount to at least ``min_support`` rows and ``min_share`` of all rows. Learning
    stops when none of the three folds yields such a rule. The order of ``rows`` does not matter.
    """
    dtype = [*((name, float) for name in statistics), ("target", bool)]
    examples = np.sort(np.array([tuple(row) for row in rows], dtype), order="target")
    support = max(min_support, min_share * len(examples))
    rules: list[Rule] = []
    fold = 0
    while fold < _FOLDS:
        holdout_mask = np.arange(len(examples)) % _FOLDS == fold
        fold += 1
        if unpruned_rule := _grow_rule(examples[~holdout_mask], statistics):
            rule = _prune_rule(unpruned_rule, examples[holdout_mask])
            covered = _coverage_mask(rule, examples)
            if examples["target"][covered].sum() >= max(
                support, min_precision * covered.sum()
            ):
                rules.append(rule)
                examples, fold = examples[~covered], 0
    return rules
