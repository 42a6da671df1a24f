"""Compaction, repair, deduplication, the clock guard and the dashboard, on small runs built here."""

import json
import os
from datetime import datetime, timedelta

import pytest

from kiln.config import Layout
from kiln.operators.metrics import closed_windows, window_metrics
from kiln.schemas import  SILVER_SCHEMA
from kiln.sources.tables import  read_table
from kiln.streaming.layers import deduplicate_readings, guarded_gold

START = datetime(2026, 3, 2, 10)
# Minutes after START at which readings were taken, by run; the third run brings late ones.
RUNS = [[0, 1, 1, 2], [4, 5, 5], [0, 1.5, 2.2, 3], [9]]


def _land(layout, name, minutes, status="running"):
    # Made-up readings.
    folder = layout.landing_dir("lines")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{name}.jsonl"), "w", encoding="utf-8") as file:
        for i, minute in enumerate(minutes):
            file.write(json.dumps({
                "machine_id": f"m{i % 2}", "temperature": 60.0 + 10 * i, "humidity": 40.0, "vibration": 0.5 * i,
                "status": status, "timestamp": (START + timedelta(minutes=minute)).isoformat() + "Z"}) + "\n")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def layouts(scratch):
    return [Layout(os.path.join(scratch, name)) for name in ("plain", "compacted")]


def test_each_reading_once(spark, scratch):
    silver, unique, checkpoint = (os.path.join(scratch, p) for p in ("silver", "unique", "checkpoint"))

    def send(*readings):
        rows = [("m1", t, 40.0, v, "idle", START + timedelta(minutes=m)) for t, v, m in readings]
        spark.createDataFrame(rows, SILVER_SCHEMA).write.mode("append").parquet(silver)
        return deduplicate_readings(spark, silver, unique, checkpoint).output_rows

    assert send((60.0, 0.0, 0), (60.0, -0.0, 0), (60.0, 0.0, 0), (60.0, 0.5, 0)) == 2
    # Much later, and after a restart, repeats still add nothing.
    assert send((60.0, 0.0, 90_000)) == 1
    assert send((60.0, 0.0, 0), (60.0, 0.5, 0), (-0.0, 0.0, 0)) == 1
    assert len(_rows(read_table(spark, unique, SILVER_SCHEMA))) == 4
