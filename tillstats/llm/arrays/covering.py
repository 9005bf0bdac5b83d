"""Learn an ordered list of threshold rules by sequential covering, based on IREP* (Cohen, 1995)."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, columns):
        """Evaluate the condition on a mapping from feature names to arrays or Spark columns."""
        column = columns[self.feature]
        return column > self.threshold if self.above else column <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions.

    ``right`` and ``wrong`` count its true and false positives among the examples not covered by earlier rules.
    """

    conditions: tuple[Condition, ...]
    right: int
    wrong: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def _matches(conditions: Sequence[Condition], examples: Examples) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(examples) for condition in conditions]
    )


def _best_condition(
    examples: Examples, target: np.ndarray, row_mask: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain on ``row_mask``, breaking ties by the gap at the threshold."""
    best, best_score = None, (1e-9, 0.0)
    labels = target[row_mask]
    for feature, column in examples.items():
        values, inverse, counts = np.unique(
            column[row_mask], return_inverse=True, return_counts=True
        )
        if len(values) < 2:
            continue
        count_below = np.cumsum(counts)[:-1]
        positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
        sides = (False, positives_below, count_below), (
            True,
            labels.sum() - positives_below,
            len(labels) - count_below,
        )
        for above, true_positives, num_covered in sides:
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / num_covered / labels.mean()
            )
            idx = int(gains.argmax())
            score = (
                gains[idx],
                (values[idx + 1] - values[idx]) / (values[-1] - values[0]),
            )
            if score > best_score:
                best = Condition(
                    feature, above, float(values[idx] + values[idx + 1]) / 2
                )
                best_score = score
    return best


def _grow_rule(
    examples: Examples, target: np.ndarray, row_mask: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions = []
    while (
        len(conditions) < max_conditions and 0 < target[row_mask].sum() < row_mask.sum()
    ):
        condition = _best_condition(examples, target, row_mask)
        if condition is None:
            break
        conditions.append(condition)
        row_mask = row_mask & condition.holds(examples)
    return conditions


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    target: np.ndarray,
    row_mask: np.ndarray,
    min_precision: float,
) -> list[Condition]:
    """Return the shortest prefix of ``conditions`` with the best score on ``row_mask``.

    The score is the number of true positives in excess of what ``min_precision`` requires. Returns an empty list
    if no prefix has a positive score.
    """
    best, best_score = [], 0.0
    for length in range(1, len(conditions) + 1):
        covered_labels = target[row_mask & _matches(conditions[:length], examples)]
        score = covered_labels.sum() - min_precision * len(covered_labels)
        if score > best_score:
            best, best_score = conditions[:length], score
    return best


def _generate_candidate_rules(
    examples: Examples,
    target: np.ndarray,
    uncovered: np.ndarray,
    max_conditions: int,
    min_precision: float,
) -> Iterator[Rule]:
    """Yield up to three rules, each grown on two folds of the ``uncovered`` examples and pruned on the third."""
    fold_ids = (
        np.where(target, np.cumsum(uncovered & target), np.cumsum(uncovered & ~target))
        % 3
    )
    for holdout in (fold_ids == fold for fold in range(3)):
        unpruned = _grow_rule(examples, target, uncovered & ~holdout, max_conditions)
        conditions = _prune_rule(
            unpruned, examples, target, uncovered & holdout, min_precision
        )
        if (
            conditions
            and (labels := target[uncovered & _matches(conditions, examples)]).mean()
            >= min_precision
        ):
            # A later condition on the same feature and direction is stricter, so the earlier one is redundant.
            strictest = {
                (condition.feature, condition.above): condition
                for condition in conditions
            }
            yield Rule(
                tuple(strictest.values()), int(labels.sum()), int((~labels).sum())
            )


def learn_rules(
    examples: Examples,
    target: np.ndarray,
    max_rules: int,
    max_conditions: int,
    min_precision: float,
) -> list[Rule]:
    """Learn an ordered list of rules that identify the examples where ``target`` is true.

    Each step selects the candidate that maximises true positives / (false positives + number of conditions) on
    the examples not yet covered. Learning stops early when no pruned candidate meets ``min_precision``.
    """
    rules, uncovered = [], np.ones(len(target), bool)
    while len(rules) < max_rules:
        candidates = list(
            _generate_candidate_rules(
                examples, target, uncovered, max_conditions, min_precision
            )
        )
        if not candidates:
            break
        rules.append(
            max(
                candidates,
                key=lambda rule: rule.right / (rule.wrong + len(rule.conditions)),
            )
        )
        uncovered &= ~_matches(rules[-1].conditions, examples)
    return rules
