"""Decision lists learned by sequential covering, based on Cohen, "Fast effective rule induction".

Each rule is grown on two thirds of the examples, adding one threshold at a time by FOIL gain, and
pruned to the prefix that performs best on the remaining third. Covered examples are then removed.
All counting runs in Spark: a single aggregation builds the histograms used to choose a threshold.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize

# Histogram bins have a relative width of about 4%, and are linearly spaced below 0.001.
_BINS_PER_E_FOLD = 24
_LINEAR_BIN_THRESHOLD = 1e-3


@dataclass(frozen=True)
class Condition:
    """A threshold test (`>` or `<=`) on one statistic. Null and NaN never match."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Column) -> Column:
        """Return whether the `statistics` struct satisfies this condition. Never null."""
        value = statistics[self.statistic]
        predicate = value > self.threshold if self.above else value <= self.threshold
        return F.coalesce(predicate & ~F.isnan(value), F.lit(False))

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Column) -> Column:
        """Return whether the `statistics` struct satisfies all conditions."""
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A row is rejected by the first matching rule, or accepted if none matches."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Column) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(statistics), str(rule))
        return case_expr


@dataclass(frozen=True)
class _Cover:
    """Counts of covered examples labelled as reject (`bad`) and accept (`good`)."""

    bad: int = 0
    good: int = 0

    def __add__(self, other: "_Cover") -> "_Cover":
        return _Cover(self.bad + other.bad, self.good + other.good)

    def __sub__(self, other: "_Cover") -> "_Cover":
        return _Cover(self.bad - other.bad, self.good - other.good)

    @property
    def precision(self) -> float:
        return self.bad / (self.bad + self.good)

    @property
    def smoothed_precision(self) -> float:
        return (self.bad + 1) / (self.bad + self.good + 2)


@dataclass(frozen=True)
class _RuleStep:
    """A condition added to a rule, with the resulting coverage of the growing and pruning sets."""

    condition: Condition
    gain: float
    growing: _Cover
    pruning: _Cover


def learn_decision_list(
    examples: DataFrame,
    statistics: Column,
    reject: Column,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_support: int = 3,
    min_precision: float = 0.9,
) -> DecisionList:
    """Learn rules that predict `reject` from the numeric fields of the `statistics` struct.

    Learning stops at the first rule that has fewer than `min_support` true positives, has precision
    below `min_precision`, or is mostly wrong on the pruning set. Examples with a null label are
    ignored. The list is empty unless both classes are present. Ties between thresholds are broken
    by the earlier field, then by the lower threshold.
    """
    features = F.col("statistics")
    labelled = examples.filter(reject.isNotNull())
    uncovered = materialize(
        labelled.select(statistics.alias("statistics"), reject.alias("bad"))
    )
    rules = []
    while len(rules) < max_rules and (steps := _grow_rule(uncovered, max_conditions)):
        steps = _prune_rule(steps)
        coverage = steps[-1].growing + steps[-1].pruning
        passes_holdout = steps[-1].pruning.smoothed_precision >= 0.5
        if (
            coverage.bad < min_support
            or coverage.precision < min_precision
            or not passes_holdout
        ):
            break
        rules.append(Rule(tuple(step.condition for step in steps)))
        uncovered = uncovered.filter(~rules[-1].holds(features))
    return DecisionList(tuple(rules))


def _grow_rule(examples: DataFrame, max_conditions: int) -> list[_RuleStep]:
    """Greedily add conditions until the rule has no false positives on the growing set."""
    field_names = examples.schema["statistics"].dataType.names
    steps = []
    while len(steps) < max_conditions and (not steps or steps[-1].growing.good):
        candidates = (
            step
            for field, bins in groupby(
                _collect_histograms(examples, field_names), lambda row: row.field
            )
            for step in _cuts(field_names[field], list(bins))
        )
        best_step = max(candidates, key=lambda step: step.gain, default=None)
        if best_step is None or best_step.gain <= 0:
            break
        steps.append(best_step)
        examples = examples.filter(best_step.condition.holds(F.col("statistics")))
    return steps


def _prune_rule(steps: list[_RuleStep]) -> list[_RuleStep]:
    """Return the shortest prefix with the highest smoothed precision on the pruning set."""
    precisions = [step.pruning.smoothed_precision for step in steps]
    return steps[: precisions.index(max(precisions)) + 1]


def _collect_histograms(examples: DataFrame, field_names: Sequence[str]) -> list[Row]:
    """Collect each statistic's non-empty bins, sorted. The bin width bounds the result size."""
    value = F.col("value")
    is_bad = F.col("bad")
    is_holdout = F.col("prunes")
    values = F.array(
        *(F.col("statistics")[name].cast("double") for name in field_names)
    )
    exploded = examples.select(
        "bad",
        (F.pmod(F.xxhash64("statistics"), F.lit(3)) == 0).alias("prunes"),
        F.posexplode(values).alias("field", "value"),
    )
    bins = exploded.filter(F.abs(value) < math.inf).groupBy(
        "field",
        F.floor(F.asinh(value / _LINEAR_BIN_THRESHOLD) * _BINS_PER_E_FOLD).alias("bin"),
    )
    counts = bins.agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.array(
            F.count_if(~is_holdout & is_bad), F.count_if(~is_holdout & ~is_bad)
        ).alias("growing"),
        F.array(
            F.count_if(is_holdout & is_bad), F.count_if(is_holdout & ~is_bad)
        ).alias("pruning"),
    )
    return sorted(counts.collect())


def _cuts(statistic: str, bins: list[Row]) -> Iterator[_RuleStep]:
    """Yield candidate `>` and `<=` splits at each midpoint between adjacent non-empty bins."""
    growing_total = sum((_Cover(*row.growing) for row in bins), _Cover())
    pruning_total = sum((_Cover(*row.pruning) for row in bins), _Cover())
    growing_below = pruning_below = _Cover()
    for lower, upper in pairwise(bins):
        growing_below += _Cover(*lower.growing)
        pruning_below += _Cover(*lower.pruning)
        threshold = (lower.high + upper.low) / 2
        for above, growing, pruning in (
            (True, growing_total - growing_below, pruning_total - pruning_below),
            (False, growing_below, pruning_below),
        ):
            if growing.bad:
                gain = growing.bad * math.log2(
                    growing.precision / growing_total.precision
                )
                yield _RuleStep(
                    Condition(statistic, above, threshold), gain, growing, pruning
                )
