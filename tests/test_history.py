"""Live gold, merged history, changed rules and schema drift, on small inputs built here."""

import os
from datetime import datetime, timedelta

import pytest
from kiln.operators.drift import landed_records, schema_drift
from kiln.operators.metrics import closed_windows, window_metrics
from kiln.operators.quality import clean_events
from kiln.sources.tables import  read_table
from kiln.streaming.layers import aggregate_gold, refine_silver
from kiln.streaming.repair import repair_gold

START = datetime(2026, 3, 2, 10)


def _at(minutes):
    return START + timedelta(minutes=minutes)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("text, expected", [
    ('{"a": 1}', {("a", "number")}),
    ('{"\\u0061": "1", "A": null}', {("a", "string"), ("A", "null")}),
    ('{"a": {"b": 1}, "c": [1], "d": true}', {("a", "object"), ("c", "array"), ("d", "boolean")}),
    *((text, {(None, "invalid")}) for text in ('{"a": 1', "[1]", "3", '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', "{}]", "{} }")),
    (" \t", set()),
])
def test_schema_drift_of_one_record(spark, text, expected):
    files = spark.createDataFrame(
        [("landing/lines/x", f"{text}\n{text}\r\n", START), ("landing/single/y", text, _at(-1))],
        "path string, content string, modified_at timestamp")
    rows = schema_drift(landed_records(files)).collect()
    assert {(r.field, r.json_type) for r in rows if r.json_type != "missing"} == expected
    assert all((r.records, r.files, r.first_seen) == (3, 2, _at(-1)) for r in rows)
    assert sum(r.json_type == "missing" for r in rows) == (6 if expected and (None, "invalid") not in expected else 0)
