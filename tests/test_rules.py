"""Validity rules, normalisation and the timestamp grammar, on rows built here."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kiln.config import Rules
from kiln.functions.time import parse_event_time
from kiln.operators.quality import clean_events, normalize_events, validate_events
from kiln.schemas import EVENT_SCHEMA

RULES = Rules()

# A made-up valid reading in the middle of every range.
BASE = {
    "machine_id": "press_7",
    "temperature": sum(RULES.temperature) / 2,
    "humidity": sum(RULES.humidity) / 2,
    "vibration": sum(RULES.vibration) / 2,
    "status": RULES.statuses[0],
    "timestamp": "2026-03-02T06:30:00Z",
}


def _range_cases(field, rule):
    """A measure passes on its bounds and fails just past them, and when it is null or NaN."""
    low, high = getattr(RULES, field)
    passing = [({field: value}, None) for value in (low, high)]
    return passing + [({field: value}, rule) for value in (low - 0.1, high + 0.1, None, float("nan"))]


# (change to the base reading, expected first failing rule or None when valid)
CASES = [
    *(case for rule, field in ((2, "temperature"), (3, "humidity"), (4, "vibration")) for case in _range_cases(field, rule)),
    *(({"status": change(status)}, None) for status in RULES.statuses for change in (str.lower, str.upper, str.title)),
    *(({"status": status}, 5) for status in (" running", "running ", "", None, "paused")),
    ({"machine_id": ""}, None),
    ({"machine_id": None}, 1),
    *(({"timestamp": text}, 6) for text in (None, "", "yesterday")),
    # earlier rules win
    ({"machine_id": None, "timestamp": "yesterday"}, 1),
    ({"vibration": -5.0, "status": "paused"}, 4),
]


def _rows(spark, cases):
    data = [tuple({**BASE, **change}[f] for f in EVENT_SCHEMA.fieldNames()) for change, _ in cases]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def test_first_failed_rule(spark):
    out = validate_events(_rows(spark, CASES)).collect()
    assert [r.failed_rule for r in out] == [want for _, want in CASES]
    assert [r.is_valid for r in out] == [want is None for _, want in CASES]


def test_clean_keeps_exactly_the_valid_rows(spark):
    raw = _rows(spark, CASES)
    kept = clean_events(raw).count()
    assert kept == sum(1 for _, want in CASES if want is None)
    labelled = validate_events(raw).filter("is_valid").count()
    assert kept == labelled


def test_normalize_keeps_every_row(spark):
    out = normalize_events(_rows(spark, CASES)).collect()
    assert len(out) == len(CASES)
    statuses = [r.status for r in out]
    assert "running" in statuses and " running" in statuses and None in statuses


GRAMMAR = [
    ("2026-03-02T06:00:01Z", datetime(2026, 3, 2, 6, 0, 1)),
    ("2026-03-02T06:00:01.250Z", datetime(2026, 3, 2, 6, 0, 1, 250000)),
    ("2026-03-02 06:00:01", datetime(2026, 3, 2, 6, 0, 1)),
    ("2026-03-02T07:00:01+01:00", datetime(2026, 3, 2, 6, 0, 1)),
    ("2026-03-02T01:30:00-05:30", datetime(2026, 3, 2, 7, 0, 0)),
    ("2026-03-02T06:00", datetime(2026, 3, 2, 6, 0, 0)),
    ("2026-03-02T06:00Z", datetime(2026, 3, 2, 6, 0, 0)),
    ("2026-03-02", datetime(2026, 3, 2)),
    ("1970-01-01T00:00:05Z", datetime(1970, 1, 1, 0, 0, 5)),
    ("2026-03-02T24:00:00Z", None),
    ("2026-02-30T08:15:00Z", None),
    ("20260302T081500Z", None),
    ("2026-7-7", None),
    ("2026", None),
    ("15:04:05", None),
    ("now", None),
    ("N/A", None),
    ("abc", None),
    ("", None),
    (" 2026-03-02T06:00:01Z", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_grammar_independent_of_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in GRAMMAR], "t string")
        got = df.select(F.unix_micros(parse_event_time("t")).alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    epoch = datetime(1970, 1, 1)
    for (text, want), row in zip(GRAMMAR, got):
        expect = None if want is None else int((want - epoch).total_seconds() * 1_000_000)
        assert row.us == expect, text


def test_nan_counts_as_greater_than_every_number(spark):
    df = spark.createDataFrame([(float("nan"),)], "t double")
    row = df.select((F.col("t") > 150).alias("gt"), F.col("t").between(-20, 150).alias("inside")).first()
    assert row.gt is True and row.inside is False
    assert math.isnan(df.first().t)
