"""Window metrics and the reports built on them, against brute-force Python on rows built here."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from kiln.operators import explore, metrics, reports
from kiln.schemas import SILVER_SCHEMA

T0 = datetime(2026, 3, 2, 10, 0, 0)

SILVER_ROWS = [
    ("m1", 80.0, 40.0, 1.0, "running", T0 + timedelta(seconds=5)),
    ("m1", 85.0, 40.0, 2.0, "error", T0 + timedelta(seconds=59, microseconds=999999)),
    ("m1", 85.1, 40.0, 3.0, "error", T0 + timedelta(minutes=1)),
    ("M1", 90.0, 40.0, 1.5, "idle", T0 + timedelta(seconds=30)),
    ("m1 ", 20.0, 40.0, 0.0, "running", T0 + timedelta(seconds=30)),
    ("", -20.0, 0.0, 50.0, "idle", T0 + timedelta(seconds=30)),
    ("m2", 72.25, 50.0, 2.345, "running", datetime(1970, 1, 1, 0, 0, 5)),
    ("m2", 72.25, 50.0, 2.345, "running", datetime(1970, 1, 1, 0, 0, 5)),
    ("m2", 70.1, 50.0, 0.1, "running", T0 + timedelta(minutes=5, seconds=1)),
]


def brute_force(rows):
    groups = defaultdict(list)
    for r in rows:
        start = r[5].replace(second=0, microsecond=0)
        groups[(r[0], start)].append(r)
    out = {}
    for (m, start), rs in groups.items():
        temps = [Decimal(str(r[1])) for r in rs]
        vibs = [Decimal(str(r[3])) for r in rs]
        mx = max(r[1] for r in rs)
        out[(m, start)] = (
            start + timedelta(minutes=1),
            float(sum(temps) / len(temps)),
            mx,
            float(sum(vibs) / len(vibs)),
            len(rs),
            sum(1 for r in rs if r[4] == "error"),
            mx > 85,
        )
    return out


def test_window_metrics_match_brute_force(spark):
    gold = metrics.window_metrics(spark.createDataFrame(SILVER_ROWS, SILVER_SCHEMA))
    got = {(r.machine_id, r.window_start): tuple(r)[2:] for r in gold.collect()}
    assert got == brute_force(SILVER_ROWS)


def test_overheating_threshold_is_strict(spark):
    gold = metrics.window_metrics(spark.createDataFrame(SILVER_ROWS, SILVER_SCHEMA))
    flags = {(r.machine_id, r.window_start.minute): r.is_overheating for r in gold.collect()}
    assert flags[("m1", 0)] is False  # peak 85.0
    assert flags[("m1", 1)] is True  # peak 85.1


def test_alerts_and_trends(spark):
    gold = metrics.window_metrics(spark.createDataFrame(SILVER_ROWS, SILVER_SCHEMA))
    alerts = reports.health_alerts(gold).collect()
    kinds = {(a.machine_id, a.window_start.minute): a.alert_type for a in alerts}
    assert kinds == {("m1", 0): "ERROR", ("m1", 1): "OVERHEATING + ERROR", ("M1", 0): "OVERHEATING"}
    starts = [a.window_start for a in alerts]
    assert starts == sorted(starts, reverse=True)
    trend = {(r.machine_id, r.window_start): r for r in reports.temperature_trend(gold).collect()}
    # 72.25 rounds half-up to 72.3
    assert trend[("m2", datetime(1970, 1, 1))].avg_temperature == 72.3
    vib = {(r.machine_id, r.window_start): r for r in reports.vibration_trend(gold).collect()}
    assert vib[("m2", datetime(1970, 1, 1))].avg_vibration == 2.35


def test_closed_windows_use_final_watermark(spark):
    silver = spark.createDataFrame(SILVER_ROWS, SILVER_SCHEMA)
    gold = metrics.window_metrics(silver)
    closed = metrics.closed_windows(gold, silver).collect()
    bound = max(r[5] for r in SILVER_ROWS) - timedelta(minutes=2)
    assert {(r.machine_id, r.window_start) for r in closed} == {
        k for k, v in brute_force(SILVER_ROWS).items() if v[0] <= bound
    }


def test_ingestion_activity_counts_distinct_exact_ids(spark):
    silver = spark.createDataFrame(SILVER_ROWS, SILVER_SCHEMA)
    rows = {r.minute: r for r in reports.ingestion_activity(silver).collect()}
    assert rows[T0].event_count == 5 and rows[T0].active_machines == 4
    approx = {r.minute: r for r in reports.approx_active_machines(silver).collect()}
    assert approx[T0].active_machines_estimate == 4
    assert sum(r.event_count for r in rows.values()) == len(SILVER_ROWS)


def test_health_and_flow_rows(spark):
    raw = spark.createDataFrame(
        [("a", 1.0, 1.0, 1.0, "running", "2026-03-02T10:00:00Z"), ("b", None, None, None, None, "abc")],
        "machine_id string, temperature double, humidity double, vibration double, status string, timestamp string",
    )
    silver = spark.createDataFrame(SILVER_ROWS[:1], SILVER_SCHEMA)
    gold = metrics.window_metrics(silver)
    runs = spark.createDataFrame([(datetime(2026, 3, 2, 11, 0),)], "run_timestamp timestamp")
    health = reports.health_summary(raw, silver, gold, runs)
    h = health.first()
    assert (h.bronze_rows, h.silver_rows, h.rejected_rows, h.quality_rate_pct) == (2, 1, 1, 50.0)
    assert h.last_bronze_timestamp == "abc"
    flow = reports.flow_report(health).collect()
    assert [r.sort_order for r in flow] == [1, 2, 3, 4, 5]
    assert flow[2].last_updated == "2026-03-02 10:00:05"
    assert flow[4].what_happens == "Quality rate: 50.0%"
    funnel = reports.quality_funnel(health).collect()
    assert funnel[0].event_count == funnel[1].event_count + funnel[2].event_count


def test_rate_is_null_on_empty_bronze(spark):
    empty = spark.createDataFrame([], "timestamp string")
    silver = spark.createDataFrame([], SILVER_SCHEMA)
    gold = metrics.window_metrics(silver)
    runs = spark.createDataFrame([], "run_timestamp timestamp")
    h = reports.health_summary(empty, silver, gold, runs).first()
    assert h.bronze_rows == 0 and h.quality_rate_pct is None and h.last_pipeline_run is None


def test_mark_text_drops_trailing_zeros(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 3, 2, 6, 0, 1, 250000),), (datetime(2026, 3, 2, 6, 0, 1),), (None,)], "t timestamp"
    )
    assert [r[0] for r in df.select(reports.mark_text("t")).collect()] == [
        "2026-03-02 06:00:01.25",
        "2026-03-02 06:00:01",
        None,
    ]


def test_raw_exploration(spark):
    raw = spark.createDataFrame(
        [("b", float("nan"), "x"), ("a", 999.0, "abc"), (None, 70.0, "2026"), ("a", None, None)],
        "machine_id string, temperature double, timestamp string",
    )
    assert {r.machine_id for r in explore.hot_readings(raw).collect()} == {"a", "b"}
    flags = [r.is_hot for r in explore.flag_hot(raw).collect()]
    assert flags == [True, True, False, False]
    counts = explore.machine_counts(raw).collect()
    assert [r.machine_id for r in counts] == [None, "a", "b"]
    summary = {r.machine_id: r for r in explore.machine_summary(raw).collect()}
    assert summary["a"].avg_temperature == 999.0 and summary["a"].event_count == 2


def test_top_n_orders_text_binary(spark):
    raw = spark.createDataFrame(
        [("a", 1.0, 1.0, 1.0, "running", t) for t in ["2026-03-02T10:00:00Z", "abc", "N/A", None, "2026-03-02T11:00:00Z"]],
        "machine_id string, temperature double, humidity double, vibration double, status string, timestamp string",
    )
    got = [r.timestamp for r in explore.latest_raw(raw, 5).collect()]
    assert got == ["abc", "N/A", "2026-03-02T11:00:00Z", "2026-03-02T10:00:00Z", None]
    assert F is not None


def test_arrival_lag_against_brute_force(spark):
    run = datetime(2026, 3, 2, 10, 10)
    lags = [5, 10, 20, 30, 200, 400, 3600]
    rows = [("m1", 70.0, 40.0, 1.0, "running", run - timedelta(seconds=s), run) for s in lags]
    df = spark.createDataFrame(
        rows,
        "machine_id string, temperature double, humidity double, vibration double, status string, "
        "event_time timestamp, ingested_at timestamp",
    )
    (r,) = reports.arrival_lag(df).collect()
    assert r.rows == 7 and r.median_lag_seconds == 30.0 and r.max_lag_seconds == 3600.0
    assert r.p95_lag_seconds == 3600.0
    assert abs(r.late_share - 3 / 7) < 1e-12


def test_relanded_events_groups_by_event_fields(spark):
    a = datetime(2026, 3, 2, 10, 0)
    b = datetime(2026, 3, 2, 10, 2)
    row = ("m1", 70.0, 40.0, 1.0, "running", "2026-03-02T09:59:00Z")
    df = spark.createDataFrame(
        [row + ("f1", a), row + ("f1", a), row + ("f2", b), ("m2", 1.0, 1.0, 1.0, "idle", "x", "f3", a)],
        "machine_id string, temperature double, humidity double, vibration double, status string, "
        "timestamp string, source_file string, ingested_at timestamp",
    )
    (r,) = reports.relanded_events(df).collect()
    assert (r.machine_id, r.runs, r.copies, r.first_ingested_at, r.last_ingested_at) == ("m1", 2, 3, a, b)


def test_reconcile_counts_and_rate(spark):
    bronze = spark.range(16).select(F.col("id").cast("string").alias("timestamp"))
    silver = spark.range(1).select(F.col("id").alias("x"))
    r = reports.reconcile(bronze, silver).first()
    # 100 * 1 / 16 = 6.25, half-up to 6.3
    assert (r.bronze_rows, r.silver_rows, r.rejected_rows, r.quality_rate_pct) == (16, 1, 15, 6.3)
    empty = spark.range(0)
    assert reports.reconcile(empty, empty).first().quality_rate_pct is None
    assert reports.reconcile(empty, empty, 0.0).first().quality_rate_pct == 0.0


def test_health_streaks_join_consecutive_alert_minutes(spark):
    def window(machine, minute, temp, errors):
        start = T0 + timedelta(minutes=minute)
        return (machine, start, start + timedelta(minutes=1), 70.0, temp, 1.0, 3, errors, temp > 85)

    gold = spark.createDataFrame(
        [
            window("m1", 0, 90.0, 0),
            window("m1", 1, 80.0, 2),
            window("m1", 2, 95.0, 0),
            window("m1", 3, 70.0, 0),  # no alert: ends the streak
            window("m1", 4, 86.0, 0),
            window("m2", 1, 70.0, 1),
        ],
        "machine_id string, window_start timestamp, window_end timestamp, avg_temperature double, "
        "max_temperature double, avg_vibration double, event_count long, error_count long, is_overheating boolean",
    )
    got = [(r.machine_id, r.streak_start.minute, r.streak_end.minute, r.windows, r.overheating_windows,
            r.error_windows, r.max_temperature) for r in reports.machine_health_streaks(gold).collect()]
    assert got == [("m1", 0, 3, 3, 2, 1, 95.0), ("m1", 4, 5, 1, 1, 0, 86.0), ("m2", 1, 2, 1, 0, 1, 70.0)]
