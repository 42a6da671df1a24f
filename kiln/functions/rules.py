"""The six validity rules as never-null boolean columns.

Each rule is wrapped in ``coalesce(..., false)`` so that a null input fails
the rule instead of making the verdict unknown: negating a three-valued
filter would otherwise lose rows. ``between`` is false for NaN, so NaN
measures fail their range rule too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln.config import Rules
from kiln.functions.time import parse_event_time


def _in_range(c: str, bounds: tuple[float, float]) -> Column:
    lo, hi = bounds
    return F.coalesce(F.col(c).between(F.lit(float(lo)), F.lit(float(hi))), F.lit(False))


def rule_checks(rules: Rules = Rules(), event_time: Column | None = None) -> list[tuple[int, Column]]:
    """``[(rule_number, passes)]`` in evaluation order, over raw event columns.

    ``event_time`` may pass an already parsed time column to avoid parsing twice.
    """
    parsed = parse_event_time("timestamp") if event_time is None else event_time
    return [
        (1, F.col("machine_id").isNotNull()),
        (2, _in_range("temperature", rules.temperature)),
        (3, _in_range("humidity", rules.humidity)),
        (4, _in_range("vibration", rules.vibration)),
        (5, F.coalesce(F.lower(F.col("status")).isin(*rules.statuses), F.lit(False))),
        (6, parsed.isNotNull()),
    ]


def is_valid(rules: Rules = Rules(), event_time: Column | None = None) -> Column:
    """True when all six rules pass; never null."""
    checks = [c for _, c in rule_checks(rules, event_time)]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def first_failed_rule(rules: Rules = Rules(), event_time: Column | None = None) -> Column:
    """Number of the first rule that fails, as int; null when the row is valid."""
    expr = None
    for num, ok in rule_checks(rules, event_time):
        expr = F.when(~ok, F.lit(num)) if expr is None else expr.when(~ok, F.lit(num))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")
