"""Event-time parsing and minute windows, as JVM-side column expressions.

Machines send their time as text. The accepted grammar is ISO-8601:
``yyyy-MM-dd``, optionally followed by ``T`` or a space and
``HH:mm[:ss[.fraction]]``, optionally followed by ``Z`` or a ``+hh:mm`` /
``-hh:mm`` offset. Text without a zone is UTC. Anything else, including
impossible dates such as 30 February or hour 24, gives null.

Spark's own lenient cast accepts far more (a bare year, a time of day that
it completes with today's date, ``now``), so the text is first matched
against the grammar and rewritten into one canonical form that carries an
explicit zone; the cast then only has to validate the calendar. Because the
canonical form always names its zone, the result does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted timestamp grammar: date, optional time, optional zone.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)


def parse_event_time(text: Column | str) -> Column:
    """Parse event-time text into a UTC ``timestamp``; null when it does not parse.

    One regular-expression match per row checks the grammar. Once a text is
    known to match, its parts sit at fixed places, so the canonical form is
    built with substring arithmetic alone: the date is the first ten
    characters, a time follows from character 11, and a zone is either a
    final ``Z`` or a final six-character ``+hh:mm`` (no other part of the
    grammar can end in a sign, two digits, a colon and two digits).
    """
    text = F.col(text) if isinstance(text, str) else text
    n = F.length(text)
    has_offset = (n >= 16) & F.substring(text, -6, 1).isin("+", "-") & (F.substring(text, -3, 1) == ":")
    zone_len = F.when(F.endswith(text, F.lit("Z")), 1).when(has_offset, 6).otherwise(0)
    body_len = n - zone_len
    body = F.substring(text, F.lit(1), body_len)
    zone = F.when(zone_len == 0, F.lit("Z")).otherwise(F.substring(text, body_len + 1, zone_len))
    clock = F.substring(body, F.lit(12), F.lit(64))
    canonical = F.concat(
        F.substring(body, 1, 10),
        F.lit("T"),
        F.when(body_len == 10, F.lit("00:00:00")).when(body_len == 16, F.concat(clock, F.lit(":00"))).otherwise(clock),
        zone,
    )
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(canonical))


def minute_start(ts: Column | str) -> Column:
    """The UTC minute an instant falls in, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * F.lit(60_000_000))


def plus_minutes(ts: Column | str, minutes: int) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts + F.make_interval(mins=F.lit(minutes))
