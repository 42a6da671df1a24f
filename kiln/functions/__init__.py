"""Column expressions shared by the operators: time parsing, rules, exact arithmetic."""

from kiln.functions.numeric import exact_mean, exact_mean_double, rate_pct, round_half_up
from kiln.functions.rules import first_failed_rule, is_valid, rule_checks
from kiln.functions.time import EVENT_TIME_PATTERN, minute_start, parse_event_time, plus_minutes

__all__ = [
    "EVENT_TIME_PATTERN",
    "exact_mean",
    "exact_mean_double",
    "first_failed_rule",
    "is_valid",
    "minute_start",
    "parse_event_time",
    "plus_minutes",
    "rate_pct",
    "round_half_up",
    "rule_checks",
]
