"""Fault injection: seeded, row-determined damage that the rules always catch."""

import pytest
from pyspark.sql import functions as F

from kiln.config import FAULT_KINDS
from kiln.operators.quality import fault_detection_summary, inject_faults, untouched_invalid_rows


@pytest.fixture(scope="module")
def valid(spark):
    return spark.range(10_000).select(
        F.format_string("machine_%05d", F.col("id") % 37).alias("machine_id"),
        (F.lit(40.0) + (F.col("id") % 400) / 10).alias("temperature"),
        (F.lit(30.0) + (F.col("id") % 300) / 10).alias("humidity"),
        ((F.col("id") % 50) / 10).alias("vibration"),
        F.element_at(F.array(F.lit("running"), F.lit("idle"), F.lit("ERROR")), (F.col("id") % 3 + 1).cast("int")).alias("status"),
        F.date_format(F.timestamp_seconds(F.lit(1772431200) + F.col("id")), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
    )


def test_share_and_kinds(valid):
    out = inject_faults(valid, rate=0.05, seed=7)
    damaged = out.filter(F.col("fault").isNotNull())
    share = damaged.count() / 10_000
    assert 0.04 <= share <= 0.06
    assert set(r.fault for r in damaged.select("fault").distinct().collect()) <= set(FAULT_KINDS)


def test_kind_shares_even(valid):
    out = inject_faults(valid, rate=0.3, seed=11).filter(F.col("fault").isNotNull())
    counts = {r.fault: r["count"] for r in out.groupBy("fault").count().collect()}
    total = sum(counts.values())
    assert total >= 2000
    for kind in FAULT_KINDS:
        assert abs(counts.get(kind, 0) / total - 1 / 6) <= 0.04


def test_exactly_one_field_changes(valid):
    out = inject_faults(valid, rate=0.2, seed=3).collect()
    base = {r.timestamp: r for r in valid.collect()}
    changed = {"null_machine_id": "machine_id", "high_temperature": "temperature", "invalid_status": "status",
               "bad_timestamp": "timestamp", "high_humidity": "humidity", "high_vibration": "vibration"}
    for r in out:
        if r.fault is None:
            continue
        key = r.timestamp if r.fault != "bad_timestamp" else None
        if key is None:
            continue
        orig = base[key]
        diffs = [c for c in valid.columns if getattr(r, c) != getattr(orig, c)]
        assert diffs == [changed[r.fault]]


def test_deterministic_and_extremes(valid):
    a = inject_faults(valid, rate=0.05, seed=5).filter("fault is not null").select("timestamp").collect()
    b = inject_faults(valid, rate=0.05, seed=5).filter("fault is not null").select("timestamp").collect()
    assert sorted(a) == sorted(b)
    assert inject_faults(valid, rate=0.0).filter("fault is not null").count() == 0
    assert inject_faults(valid, rate=1.0).filter("fault is null").count() == 0
    only = inject_faults(valid, rate=1.0, kind="high_humidity")
    assert only.filter(F.col("humidity") != 150).count() == 0
    with pytest.raises(ValueError):
        inject_faults(valid, kind="melted")


def test_rules_reject_every_damaged_row(valid):
    damaged = inject_faults(valid, rate=0.05, seed=42)
    summary = fault_detection_summary(damaged).collect()
    assert len(summary) == 6
    assert all(r.rejected_rows == r.injected_rows for r in summary)
    assert [r.first_rule for r in summary] == [1, 2, 3, 4, 5, 6]
    assert untouched_invalid_rows(damaged) == 0
