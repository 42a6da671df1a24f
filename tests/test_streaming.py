"""Streaming layers: watermark semantics across runs, restarts, and the run log."""

import os
from datetime import datetime

import pytest
from pyspark.sql import types as T

from kiln.config import Layout
from kiln.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from kiln.sources.tables import ensure_layers, read_layer, read_table
from kiln.streaming import accounting, layers
from kiln.streaming.layers import aggregate_gold, ingest_bronze, progress_table, refine_silver


def at(hh, mm, ss=0):
    return datetime(2026, 3, 2, hh, mm, ss)


# One machine; each entry is one run's event times, landed before that run.
RUNS = [
    [at(10, 0, 5), at(10, 0, 59), at(10, 1, 0)],
    [at(10, 3)],
    [at(10, 0, 30), at(10, 0, 31), at(10, 1, 30)],
    [at(10, 4)],
    [],
    [at(23, 0)],
    [at(10, 5)],
]
# New gold windows after each run, as (window start, rows).
EXPECTED = [
    set(),
    {(at(10, 0), 2)},
    set(),
    {(at(10, 1), 2)},
    set(),
    {(at(10, 3), 1), (at(10, 4), 1)},
    set(),
]


def _silver(spark, times, run):
    rows = [("m1", 70.0, 40.0, 1.0, "running", t, run) for t in times]
    schema = T.StructType(SILVER_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType())])
    return spark.createDataFrame(rows, schema)


def test_watermark_scenario_across_runs(spark, scratch):
    src, gold, ckpt = (os.path.join(scratch, p) for p in ("silver", "gold", "ckpt"))
    spark.createDataFrame([], SILVER_SCHEMA).write.parquet(src)
    seen = set()
    all_rows = []
    runs = {}
    for i, times in enumerate(RUNS):
        run_at = datetime(2026, 3, 3, 0, i)
        if times:
            batch = _silver(spark, times, run_at)
            batch.write.mode("append").parquet(src)
            all_rows.append(batch)
        runs[run_at] = progress_table(aggregate_gold(spark, src, gold, ckpt)).orderBy("batch_id").collect()
        now = {(r.window_start, r.event_count) for r in read_table(spark, gold, GOLD_SCHEMA).collect()}
        assert now - seen == EXPECTED[i], f"run {i + 1}"
        seen = now
    # The batch replay of the watermark rules gives the same final table and late rows.
    history = all_rows[0]
    for b in all_rows[1:]:
        history = history.unionByName(b)
    replayed = {(r.window_start, r.event_count) for r in accounting.gold_as_streamed(history).collect()}
    assert replayed == seen
    late = sorted(r.event_time for r in accounting.late_rows(history).collect())
    assert late == [at(10, 0, 30), at(10, 0, 31), at(10, 5)]
    progress = accounting.stream_progress(history).collect()
    assert sum(r.windows_emitted for r in progress) == len(seen)
    assert sum(r.late_rows for r in progress) == 3
    assert progress[0].watermark is None
    # The real stream's own progress agrees run by run: the data batch runs under the
    # replayed watermark and reads the run's rows; the run's batches emit the replayed windows.
    for r in progress:
        batches = runs[r.ingested_at]
        assert batches[0].watermark == r.watermark
        assert batches[0].input_rows == r.input_rows
        assert sum(b.output_rows for b in batches) == r.windows_emitted


def _land(root, name, text):
    path = os.path.join(root, "landing", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _event(machine, ts, temp=70.0, status="running"):
    return (
        f'{{"machine_id": "{machine}", "temperature": {temp}, "humidity": 40.0, '
        f'"vibration": 1.0, "status": "{status}", "timestamp": "{ts}"}}'
    )


def test_bronze_restart_reads_each_file_once(spark, scratch):
    layout = Layout(scratch)
    _land(scratch, "single/a.json", _event("m1", "2026-03-02T10:00:00Z").replace(", ", ",\n  "))
    _land(scratch, "lines/b.jsonl", _event("m2", "2026-03-02T10:00:01Z") + "\nnot json\n")
    first = ingest_bronze(spark, layout)
    assert first.output_rows == 3
    assert ingest_bronze(spark, layout).output_rows == 0
    _land(scratch, "lines/c.jsonl", _event("m3", "2026-03-02T10:00:02Z") + "\n")
    assert ingest_bronze(spark, layout).output_rows == 1
    bronze = read_layer(spark, layout, "bronze").collect()
    assert len(bronze) == 4
    assert sorted(r.source_file.rsplit("/", 2)[-2] + "/" + r.source_file.rsplit("/", 1)[-1] for r in bronze) == [
        "lines/b.jsonl", "lines/b.jsonl", "lines/c.jsonl", "single/a.json"]
    assert len({r.ingested_at for r in bronze}) == 2


def test_bronze_finds_nested_files_without_listing_landing_in_the_driver(spark, scratch):
    layout = Layout(scratch)
    for i in range(5):
        _land(scratch, f"single/machine_{i}_N/A.json", _event(f"m{i}", "N/A"))
    run = ingest_bronze(spark, layout, max_files_per_trigger=2)
    assert (run.batches, run.output_rows) == (3, 5)
    assert all("/landing/" not in source.description for p in run.progress for source in p.sources)
    assert ingest_bronze(spark, layout).output_rows == 0


def test_a_stream_that_began_without_a_log_of_files_goes_on(spark, scratch, monkeypatch):
    layout = Layout(scratch)
    _land(scratch, "lines/a.jsonl", _event("m1", "2026-03-02T10:00:00Z"))
    with monkeypatch.context() as patched:
        patched.setattr(layers, "_logs_landing", lambda *_: False)
        assert ingest_bronze(spark, layout).output_rows == 1
    _land(scratch, "lines/b.jsonl", _event("m2", "2026-03-02T10:00:01Z"))
    assert ingest_bronze(spark, layout).output_rows == 1
    assert sorted(r.machine_id for r in read_layer(spark, layout, "bronze").collect()) == ["m1", "m2"]


def test_a_batch_read_by_many_tasks_can_go_into_one_file(spark, scratch):
    # Made-up readings, one bronze file per task.
    row = ("m1", 70.0, 40.0, 1.0, "RUNNING", "2026-03-02T10:00:00Z", "a.json", at(10, 1))
    layouts = [Layout(os.path.join(scratch, name)) for name in ("many", "one")]
    for layout, files in zip(layouts, (None, 1)):
        ensure_layers(spark, layout)
        spark.createDataFrame([row] * 400, BRONZE_SCHEMA).repartition(4).write.mode("append").parquet(layout.bronze)
        run = refine_silver(spark, layout, files_per_batch=files)
        assert (run.batches, run.output_rows) == (1, 400)
    many, one = (read_layer(spark, layout, "silver") for layout in layouts)
    assert many.count() == one.count() == 400
    assert len(one.inputFiles()) == 1 < len(many.inputFiles())
