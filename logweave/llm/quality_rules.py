"""Quality rules: an ordered decision list learned from labelled document statistics.

Sequential covering: a rule is a conjunction of thresholds grown on two thirds of
the labelled rows until it covers no good document, pruned on the last third, and
kept, pruned or as grown, if it is precise.  Its rows are then set aside and the
next rule is grown.  The list becomes one Spark conditional expression over statistics columns.

Null and empty texts have too few words and are rejected.  Repeated rows get the same
verdict, and each of them counts in training.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.labelled import training_rows
from logweave.llm.statistics import RATIOS


class Condition(NamedTuple):
    column: str
    above: bool
    limit: float

    def holds(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        return columns[self.column] > self.limit if self.above else columns[self.column] <= self.limit

    def expression(self) -> Column:
        return F.col(self.column) > self.limit if self.above else F.col(self.column) <= self.limit


Rule = tuple[Condition, ...]


def covers(rule: Rule, columns: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(columns) for c in rule])


def _grow(columns: dict[str, np.ndarray], bad: np.ndarray, cuts: int, max_conditions: int) -> Rule:
    """Add the condition of highest information gain until no good row is covered."""
    rule, inside = (), np.ones(len(bad), bool)
    while len(rule) < max_conditions and (~bad[inside]).any():
        before = np.log2(bad[inside].mean())
        best, gain = None, 1e-9
        for name, values in columns.items():
            own, label = values[inside], bad[inside]
            limits = np.unique(np.quantile(own, np.linspace(0, 1, cuts)))
            place = np.searchsorted(limits, own)
            hits, rows = (np.bincount(place, w, len(limits) + 1).cumsum() for w in (label, np.ones(len(own))))
            for above, p, n in ((False, hits, rows), (True, hits[-1] - hits, rows[-1] - rows)):
                found = np.where(p > 0, p * (np.log2(np.maximum(p, 1e-9) / np.maximum(n, 1)) - before), 0)[:len(limits)]
                k = int(found.argmax())
                if found[k] > gain:
                    best, gain = Condition(name, above, float(limits[k])), found[k]
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(columns)
    return rule


def _worth(rule: Rule, columns: dict[str, np.ndarray], bad: np.ndarray) -> float:
    hit = covers(rule, columns)
    return (bad[hit].sum() - (~bad[hit]).sum()) / max(hit.sum(), 1)


def learn_rules(columns: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.99, least: int = 3, cuts: int = 65,
                max_conditions: int = 5, max_rules: int = 20) -> list[Rule]:
    """Rules, in order, that together recognise ``bad`` rows.

    A rule must cover ``least`` bad rows and, among all rows left, be right for
    the share ``precision``.  Without bad or without good rows there are none.
    """
    rules: list[Rule] = []
    turn = np.arange(len(bad)) % 3 == 2
    left, open_to_use = np.ones(len(bad), bool), dict(columns)
    while len(rules) < max_rules:
        grow, prune = left & ~turn, left & turn
        if bad[grow].sum() < least or bad[grow].all():
            break
        grown = rule = _grow({k: v[grow] for k, v in open_to_use.items()}, bad[grow], cuts, max_conditions)
        held = {k: v[prune] for k, v in columns.items()}
        while len(rule) > 1 and _worth(rule[:-1], held, bad[prune]) >= _worth(rule, held, bad[prune]):
            rule = rule[:-1]
        hits = [(r, left & covers(r, columns)) for r in (rule, grown) if r]
        rule, hit = next(((r, h) for r, h in hits if bad[h].sum() >= least and bad[h].mean() >= precision), ((), left))
        if not rule:
            if not grown or len(open_to_use) == 1:
                break
            del open_to_use[grown[0].column]  # what this column suggests first does not hold up
            continue
        rules.append(rule)
        left &= ~hit
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that a row of statistics meets; 0 if none does."""
    number = F.lit(0)
    for k, rule in reversed(list(enumerate(rules, 1))):
        test = rule[0].expression()
        for condition in rule[1:]:
            test = test & condition.expression()
        number = F.when(test, k).otherwise(number)
    return number


def fit_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn the list from labelled documents outside the held-out fold."""
    rows = training_rows(statistics, labels, "quality")
    return learn_rules({c: rows[c].to_numpy() for c in RATIOS}, rows["label"].to_numpy() == 0)


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics with ``base_failed`` (under 10 words, or over 20 % of them in repeated passages), ``rule`` and ``kept``."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = statistics.withColumns({"base_failed": failed, "rule": rule_number(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
