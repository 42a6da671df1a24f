"""Dashboard reports over the layers and the run log.

Each layer is reduced to a one-row aggregate before anything is combined,
so the health row costs one scan per layer whatever the table sizes. The
other layers' aggregates enter as scalar subqueries: no join, and the
optimizer merges subqueries over the same table into one scan. Multi-row
tiles are produced from that single row with ``inline`` over an array of
structs, which reads it once instead of once per output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.config import RULE_NAMES
from kiln.functions.numeric import rate_pct, round_half_up
from kiln.functions.time import minute_start, parse_event_time


def _scalar(df: DataFrame, value: Column) -> Column:
    """One aggregate of a table as a scalar subquery."""
    return df.select(value).scalar()


def layer_freshness(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Latest mark per layer: bronze text maximum, parsed bronze time, silver time, gold window end.

    ``last_bronze_timestamp`` is a text maximum: once a row says ``abc`` it
    stays ``abc``. ``last_bronze_event_time`` parses every bronze row with the
    silver grammar, valid or not, and is the honest freshness mark.
    """
    return bronze.agg(
        F.max("timestamp").alias("last_bronze_timestamp"),
        F.max(parse_event_time("timestamp")).alias("last_bronze_event_time"),
    ).select(
        "*",
        _scalar(silver, F.max("event_time")).alias("last_silver_event_time"),
        _scalar(gold, F.max("window_end")).alias("last_gold_window_end"),
    )


def health_summary(bronze: DataFrame, silver: DataFrame, gold: DataFrame, runs: DataFrame) -> DataFrame:
    """One health row: counts per layer, rejects, quality and the latest mark of each layer.

    Quality is ``100 * silver / bronze`` rounded half-up to one decimal and
    null on an empty bronze. Rejects are a subtraction, so backlog silver has
    not read yet counts as rejected; ``rejects_by_rule`` gives the true split.
    """
    one = bronze.agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.max("timestamp").alias("last_bronze_timestamp")
    ).select(
        "*",
        _scalar(silver, F.count(F.lit(1))).alias("silver_rows"),
        _scalar(silver, F.max("event_time")).alias("last_silver_event_time"),
        _scalar(gold, F.count(F.lit(1))).alias("gold_window_rows"),
        _scalar(gold, F.max("window_end")).alias("last_gold_window_end"),
        _scalar(runs, F.max("run_timestamp")).alias("last_pipeline_run"),
    )
    return one.select(
        "bronze_rows",
        "silver_rows",
        "gold_window_rows",
        (F.col("bronze_rows") - F.col("silver_rows")).alias("rejected_rows"),
        rate_pct("silver_rows", "bronze_rows").alias("quality_rate_pct"),
        "last_bronze_timestamp",
        "last_silver_event_time",
        "last_gold_window_end",
        "last_pipeline_run",
    )


def reconcile(bronze: DataFrame, silver: DataFrame, empty_rate: float | None = None) -> DataFrame:
    """One row: bronze and silver rows, rejects as their difference, and the quality rate.

    Rejects are a subtraction, so bronze rows silver has not processed yet
    count as rejected. The rate is half-up to one decimal; ``empty_rate`` is
    returned for an empty bronze (null in reports, 0.0 in the run log).
    """
    return (
        bronze.agg(F.count(F.lit(1)).alias("bronze_rows"))
        .select("*", _scalar(silver, F.count(F.lit(1))).alias("silver_rows"))
        .select(
            "bronze_rows",
            "silver_rows",
            (F.col("bronze_rows") - F.col("silver_rows")).alias("rejected_rows"),
            rate_pct("silver_rows", "bronze_rows", empty_rate).alias("quality_rate_pct"),
        )
    )


def mark_text(ts: Column | str) -> Column:
    """A UTC instant as ``yyyy-MM-dd HH:mm:ss`` plus ``.fraction`` without trailing zeros."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    base = F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(micros == 0, base).otherwise(
        F.concat(base, F.lit("."), frac)
    )


def _rows(names: tuple[str, ...], *rows: tuple) -> Column:
    """An array of structs with the same field names, for ``inline``."""
    return F.array(*[F.struct(*[v.alias(n) for n, v in zip(names, row)]) for row in rows])


FLOW_FIELDS = ("sort_order", "stage", "location", "row_count", "last_updated", "what_happens")


def flow_report(health: DataFrame) -> DataFrame:
    """Five dashboard rows from the health row: landing, bronze, silver, gold, rejected.

    Landing shows the bronze figures: files are counted by
    ``landing_file_count``, not here.
    """
    raw_mark, silver_mark = F.col("last_bronze_timestamp"), mark_text("last_silver_event_time")
    rate_text = F.concat(F.lit("Quality rate: "), F.col("quality_rate_pct").cast("string"), F.lit("%"))
    rows = _rows(
        FLOW_FIELDS,
        (F.lit(1), F.lit("landing"), F.lit("landing"), F.col("bronze_rows"), raw_mark, F.lit("readings sent")),
        (F.lit(2), F.lit("bronze"), F.lit("tables/bronze_events"), F.col("bronze_rows"), raw_mark,
         F.lit("readings as sent")),
        (F.lit(3), F.lit("silver"), F.lit("tables/silver_events"), F.col("silver_rows"), silver_mark,
         F.lit(f"readings that pass rules 1 to {len(RULE_NAMES)}")),
        (F.lit(4), F.lit("gold"), F.lit("tables/gold_machine_metrics"), F.col("gold_window_rows"),
         mark_text("last_gold_window_end"), F.lit("machine minutes")),
        (F.lit(5), F.lit("rejects"), F.lit("tables/bronze_events"), F.col("rejected_rows"), silver_mark, rate_text),
    )
    return (
        health.select(F.inline(rows))
        .select(
            F.col("sort_order").cast("int"),
            "stage",
            "location",
            F.col("row_count").cast("long"),
            F.col("last_updated").cast("string"),
            "what_happens",
        )
        .orderBy("sort_order")
    )


def quality_funnel(health: DataFrame) -> DataFrame:
    """Three bars from the health row: raw, valid and rejected rows."""
    rows = _rows(
        ("stage", "event_count", "sort_order"),
        (F.lit("Bronze (Raw)"), F.col("bronze_rows"), F.lit(1)),
        (F.lit("Silver (Valid)"), F.col("silver_rows"), F.lit(2)),
        (F.lit("Rejected"), F.col("rejected_rows"), F.lit(3)),
    )
    return (
        health.select(F.inline(rows))
        .select("stage", F.col("event_count").cast("long"), F.col("sort_order").cast("int"))
        .orderBy("sort_order")
    )


def ingestion_activity(silver: DataFrame) -> DataFrame:
    """Valid readings and exact distinct machines per minute of event time.

    Includes minutes the stream has not closed yet. Rows are first reduced
    to one per minute and machine (partially, before the shuffle), then to
    one per minute, which is cheaper than a distinct aggregate beside a count.
    """
    per_machine = silver.groupBy(minute_start("event_time").alias("minute"), "machine_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_machine.groupBy("minute")
        .agg(F.sum("n").cast("long").alias("event_count"), F.count("machine_id").alias("active_machines"))
        .orderBy("minute")
    )


def approx_active_machines(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings per minute and an HyperLogLog estimate of distinct machines.

    Works on streams with a watermark (where exact distinct counts are not supported) and needs
    constant memory per minute however large the fleet. The relative standard
    error is ``rsd``; small fleets are counted exactly by the sketch.
    """
    estimate = F.greatest(F.approx_count_distinct("machine_id", rsd), F.lit(1)).cast("long")
    return (
        silver.groupBy(F.window("event_time", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("event_count"), estimate.alias("active_machines_estimate"))
        .select(F.col("w.start").alias("minute"), "event_count", "active_machines_estimate")
    )


def temperature_trend(gold: DataFrame, digits: int | None = 1) -> DataFrame:
    """Per window: mean and peak temperature rounded half-up to ``digits`` decimals, for charting.

    Gold means are exact decimal means stored as the nearest double, so
    rounding them here rounds the exact mean.
    """
    return gold.select(
        "window_start",
        "machine_id",
        round_half_up("avg_temperature", digits).alias("avg_temperature"),
        round_half_up("max_temperature", digits).alias("max_temperature"),
    ).orderBy("window_start", "machine_id")


def vibration_trend(gold: DataFrame, digits: int | None = 2) -> DataFrame:
    """Per window: mean vibration rounded half-up to ``digits`` decimals, and the reading count."""
    return gold.select(
        "window_start",
        "machine_id",
        round_half_up("avg_vibration", digits).alias("avg_vibration"),
        "event_count",
    ).orderBy("window_start", "machine_id")


def alert_type(overheating: Column, errors: Column) -> Column:
    """The conditions that hold, joined by " + "."""
    return F.concat_ws(" + ", F.when(overheating, "OVERHEATING"), F.when(errors > 0, "ERROR"))


def alerts(gold: DataFrame, digits: int | None = 1) -> DataFrame:
    """Overheating or erroring windows with an alert type; unordered, so it also runs on streams."""
    return gold.filter(F.col("is_overheating") | (F.col("error_count") > 0)).select(
        "machine_id",
        "window_start",
        "window_end",
        round_half_up("max_temperature", digits).alias("max_temperature"),
        "error_count",
        "is_overheating",
        alert_type(F.col("is_overheating"), F.col("error_count")).alias("alert_type"),
    )


def health_alerts(gold: DataFrame, digits: int | None = 1) -> DataFrame:
    """Alerts newest first, then by machine."""
    return alerts(gold, digits).orderBy(F.col("window_start").desc(), F.col("machine_id").asc())


def run_history(runs: DataFrame) -> DataFrame:
    """Successful runs, oldest first, with layer totals, files landed, quality and duration."""
    return (
        runs.filter(F.col("status") == "success")
        .orderBy("run_timestamp", "run_id")
        .select(
            "run_timestamp",
            F.col("bronze_rows_total").alias("bronze"),
            F.col("silver_rows_total").alias("silver"),
            F.col("gold_windows_total").alias("gold"),
            "landing_files_added",
            "quality_rate_pct",
            "duration_seconds",
        )
    )


def latest_runs(runs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent runs of any status; ties by run id."""
    return runs.orderBy(F.col("run_timestamp").desc(), F.col("run_id").asc()).limit(n)


def relanded_events(silver: DataFrame) -> DataFrame:
    """Valid readings that arrived in more than one ingest run, with their copies.

    A file landed again under a new name is ingested again, and nothing
    downstream removes the copy, so such readings count twice in silver and
    gold. ``silver`` carries the raw ``timestamp`` text, ``source_file`` and
    ``ingested_at``; a reading is identified by its six event fields.
    """
    key = ["machine_id", "temperature", "humidity", "vibration", "status", "timestamp"]
    per_run = silver.groupBy(*key, "ingested_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files")
    )
    return (
        per_run.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("rows").cast("long").alias("copies"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(F.col("runs") > 1)
        .select(*key, F.col("runs").cast("long"), "copies", "first_ingested_at", "last_ingested_at")
    )


def arrival_lag(silver: DataFrame, watermark_seconds: int = 120, accuracy: int = 10_000) -> DataFrame:
    """Per ingest run: how long valid readings took to arrive, to tune the watermark delay.

    The lag is ``ingested_at - event_time`` in seconds. Quantiles come from a
    fixed-size sketch (``percentile_approx``), so a run holding a third of all
    rows still needs bounded memory; ``late_share`` is exact.
    """
    lag = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        silver.withColumn("_lag", lag)
        .groupBy("ingested_at")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx("_lag", 0.5, accuracy).alias("median_lag_seconds"),
            F.percentile_approx("_lag", 0.95, accuracy).alias("p95_lag_seconds"),
            F.max("_lag").alias("max_lag_seconds"),
            (F.count_if(F.col("_lag") > F.lit(float(watermark_seconds))) / F.count(F.lit(1))).alias("late_share"),
        )
        .orderBy("ingested_at")
    )


def machine_health_streaks(gold: DataFrame) -> DataFrame:
    """Runs of consecutive alerting minutes per machine, to tell a stuck sensor from a spike.

    An alerting window overheated or reported an error. Consecutive windows
    of one machine (each starting one minute after the previous) form one
    streak. The ordered window is partitioned by machine over gold, which
    holds at most one row per machine and minute, so even a machine sending
    a third of all readings contributes only its minutes.
    """
    alerting = gold.filter(F.col("is_overheating") | (F.col("error_count") > 0))
    minute = F.floor(F.unix_micros("window_start") / F.lit(60_000_000))
    per_machine = Window.partitionBy("machine_id").orderBy("window_start")
    return (
        alerting.withColumn("_island", minute - F.row_number().over(per_machine))
        .groupBy("machine_id", "_island")
        .agg(
            F.min("window_start").alias("streak_start"),
            F.max("window_end").alias("streak_end"),
            F.count(F.lit(1)).alias("windows"),
            F.count_if("is_overheating").alias("overheating_windows"),
            F.count_if(F.col("error_count") > 0).alias("error_windows"),
            F.max("max_temperature").alias("max_temperature"),
        )
        .drop("_island")
        .orderBy(F.col("windows").desc(), "machine_id", "streak_start")
    )
