"""Machine reports over whole histories, against plain Python on small tables built here."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kiln.config import GoldSettings
from kiln.operators import machines
from kiln.operators.forecast import overheating_forecast
from kiln.operators.machines import machine_utilization, vibration_alerts
from kiln.operators.metrics import window_metrics
from kiln.plans import jobs
from kiln.schemas import DATED_SCHEMA
from kiln.streaming import accounting

START = datetime(2026, 3, 2, 10)
ORDER = {"running": 0, "idle": 1, "error": 2}


@pytest.fixture(scope="module")
def readings():
    """Made-up readings: a busy machine over many hours, a quiet one, one with a reset clock, and repeats."""
    rng = random.Random(3)
    rows = []
    for machine, n, span in (("busy", 600, 30_000), ("quiet", 9, 90_000), ("Busy", 40, 4_000), ("once", 1, 10)):
        for _ in range(n):
            at = START + timedelta(seconds=rng.choice([0, 0.25, 0.5]) + rng.randrange(span))
            vibration = 40.0 if rng.random() < 0.02 else rng.randrange(20, 30) / 10
            rows.append((machine, 60.0 + rng.random(), 40.0, vibration, rng.choice(list(ORDER)), at,
                         START + timedelta(minutes=2 * (int((at - START).total_seconds()) // 120 + rng.choice([1, 1, 1, 9])))))
    rows.append(("quiet", 60.0, 40.0, -0.0, "idle", datetime(1970, 1, 1), START + timedelta(minutes=4)))
    at = START + timedelta(seconds=7)
    rows += [("edge", 60.0, 40.0, 0.0, "idle", at + timedelta(seconds=s), START) for s in (0, 300, 601)]
    rows += [("edge", 60.0, 40.0, 0.0, "error", at, START)]
    return rows + rows[::10]


@pytest.fixture(scope="module")
def silver(spark, readings):
    return spark.createDataFrame(readings, DATED_SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(silver):
    return silver.limit(0)


def test_utilization_matches_plain_python(silver, readings, empty):
    expected = {}
    for machine in {r[0] for r in readings}:
        states = {}
        for r in readings:
            if r[0] == machine:
                states[r[5]] = max(states.get(r[5], "running"), r[4], key=ORDER.get)
        times, sums = sorted(states), dict.fromkeys([*ORDER, "silences"], 0)
        for a, b in zip(times, times[1:]):
            if b - a > timedelta(minutes=5):
                sums["silences"] += 1
            else:
                sums[states[a]] += (b - a).total_seconds()
        expected[machine] = tuple(sums.values())
    got = {r[0]: tuple(r)[1:] for r in machine_utilization(silver).collect()}
    assert got == expected
    assert got["edge"] == (0.0, 0.0, 300.0, 1) and got["once"] == (0.0, 0.0, 0.0, 0)
    assert machine_utilization(empty).count() == 0


def test_busy_machines_get_shorter_slices(silver, monkeypatch):
    usual = sorted(machine_utilization(silver).collect())
    monkeypatch.setattr(machines, "SLICE_READINGS", 20)
    width, tasks = machines._slicing(silver, 3600)
    assert width <= 3600 * machines.MICROS // 4 and tasks >= 30
    assert sorted(machine_utilization(silver).collect()) == usual


def test_vibration_alerts_match_plain_python(silver, readings, empty):
    expected = {}
    for machine in {r[0] for r in readings}:
        own = [(r[3], r[5].replace(second=0, microsecond=0)) for r in readings if r[0] == machine]
        values = sorted(v for v, _ in own)
        q1, q3 = (values[-(-k * len(values) // 4) - 1] for k in (1, 3))
        limit = q3 + 3 * (q3 - q1)
        for minute in {m for _, m in own}:
            spikes = [v for v, m in own if m == minute and v > limit + 1e-6]
            if spikes:
                expected[machine, minute] = (max(spikes), len(spikes))
    got = {(r.machine_id, r.window_start): (r.max_vibration, r.spike_count) for r in vibration_alerts(silver).collect()}
    assert got == expected and len(got) > 5
    assert vibration_alerts(empty).count() == 0


def test_delay_sweep_equals_single_replays(silver, empty):
    swept = accounting.watermark_delay_sweep(silver, (2, 10, 60)).collect()
    for row in swept:
        settings = GoldSettings(watermark=f"{row.delay_minutes} minutes")
        gold = accounting.gold_as_streamed(silver, settings).collect()
        assert row.dropped_rows == accounting.late_rows(silver, settings).count()
        assert row.emitted_windows == len(gold)
        marks = [(r.closed_through, r.ingested_at) for r in accounting.batch_watermarks(silver, settings).collect()]
        waits = sorted((min(run for through, run in marks if through >= g.window_end) - g.window_end).total_seconds()
                       for g in gold)
        assert row.median_emission_seconds == waits[-(-len(waits) // 2) - 1]
        assert row.p95_emission_seconds == waits[-(-95 * len(waits) // 100) - 1]
    assert swept[0].dropped_rows > swept[-1].dropped_rows
    assert [tuple(r) for r in accounting.watermark_delay_sweep(empty, (2,)).collect()] == [(2, 0, 0, None, None)]


def test_forecast_knows_no_future(spark, silver, empty):
    gold = window_metrics(silver)
    latest = gold.agg(F.max("window_start")).first()[0]
    before = {(r.machine_id, r.window_start): r.forecast_temperature for r in overheating_forecast(gold, minutes=600).collect()}
    changed = latest - timedelta(minutes=300)
    hotter = F.when(F.col("window_start") >= changed, F.col("max_temperature") + 50).otherwise(F.col("max_temperature"))
    after = {(r.machine_id, r.window_start): r.forecast_temperature
             for r in overheating_forecast(gold.withColumn("max_temperature", hotter), minutes=600).collect()}
    assert before.keys() == after.keys() and None not in before.values()
    early = [k for k in before if k[1] < changed + timedelta(minutes=10)]
    assert early and all(before[k] == after[k] for k in early)
    assert before != after
    assert overheating_forecast(empty.transform(window_metrics)).count() == 0


def test_forecast_beats_repeating_the_last_value(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    earlier = jobs.gold(spark, tables).select(
        "machine_id", (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_start"),
        F.col("max_temperature").alias("earlier"))
    n, error, repeated = jobs.overheating_forecast(spark, tables).join(earlier, ["machine_id", "window_start"]).agg(
        F.count("*"), F.avg(F.abs(F.col("forecast_temperature") - F.col("max_temperature"))),
        F.avg(F.abs(F.col("earlier") - F.col("max_temperature")))).first()
    assert n >= 1000 and error <= 0.75 * repeated
