"""Named jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet file or folder per table:
``sensor_readings`` (bronze as ingested: six event fields plus
``source_file`` and ``ingested_at``), ``run_log`` and ``landing_files``.
Silver and gold are derived here with the same transforms the streaming
layers run, so every report reads the whole history and grows with it.

Jobs that write (``refine_silver``, ``reject_quarantine``, ``write_events``)
write into a fresh folder under the session's shared checkpoint folder and
return the written table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.config import DEFAULT_FAULT_RATE, GoldSettings, Rules
from kiln.functions.numeric import rate_pct
from kiln.operators import drift, explore, forecast, machines, metrics, quality, reports
from kiln.schemas import BRONZE_SCHEMA, EVENT_FIELDS, RUN_LOG_SCHEMA, SILVER_SCHEMA
from kiln.session import work_dir
from kiln.sources.landing import read_events, write_events as land_events
from kiln.sources.tables import TABLE_FORMAT, read_table, stream_table
from kiln.streaming import accounting
from kiln.streaming.layers import deduplicate_readings as append_unique
from kiln.streaming.layers import run_available, silver_stream

RAW_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze as ingested."""
    return spark.read.parquet(table_path(tables_dir, "sensor_readings")).select(*RAW_COLUMNS)


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "run_log")).select(*[f.name for f in RUN_LOG_SCHEMA.fields])


def silver(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver as the silver stream derives it from bronze."""
    return quality.clean_events(sensor_readings(spark, tables_dir), Rules(), keep)


def gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window of the valid readings, closed or not (batch gold)."""
    return metrics.window_metrics(silver(spark, tables_dir), GoldSettings())


# --- raw exploration -------------------------------------------------------


def select_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.select_readings(sensor_readings(spark, tables_dir))


def hot_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.hot_readings(sensor_readings(spark, tables_dir))


def flag_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.flag_hot(sensor_readings(spark, tables_dir))


def machine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.machine_summary(sensor_readings(spark, tables_dir))


def machine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.machine_counts(sensor_readings(spark, tables_dir))


def latest_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.latest_raw(sensor_readings(spark, tables_dir), 5)


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.latest_readings(silver(spark, tables_dir), 5)


# --- quality -----------------------------------------------------------------


def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.normalize_events(sensor_readings(spark, tables_dir).select(*EVENT_FIELDS))


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_events(sensor_readings(spark, tables_dir).select(*EVENT_FIELDS))


def corrupt_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.corrupt_rows(sensor_readings(spark, tables_dir))


def silver_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.silver_violations(silver(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(sensor_readings(spark, tables_dir))


def rejects_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rejects_by_rule(sensor_readings(spark, tables_dir))


def quarantine_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quarantine_by_machine(sensor_readings(spark, tables_dir))


def valid_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows (eight columns, unchanged) that pass all six rules."""
    raw = sensor_readings(spark, tables_dir)
    return quality.validate_events(raw).filter("is_valid").select(*raw.columns)


def inject_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw rows with faults injected at the default rate and seed."""
    return quality.inject_faults(valid_raw_rows(spark, tables_dir), DEFAULT_FAULT_RATE, seed=42)


def fault_detection_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inject faults into valid rows and count, per kind, how many the rules reject."""
    damaged = quality.inject_faults(valid_raw_rows(spark, tables_dir), DEFAULT_FAULT_RATE, seed=42)
    return quality.fault_detection_summary(damaged)


def reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver and the quarantine of rejected rows; return the quarantine table.

    Every raw row lands in exactly one of the two tables.
    """
    root = work_dir(spark, "quarantine")
    raw = sensor_readings(spark, tables_dir)
    quality.clean_events(raw).write.mode("errorifexists").format(TABLE_FORMAT).save(f"{root}/silver_events")
    quality.quarantine_rows(raw).write.mode("errorifexists").format(TABLE_FORMAT).save(f"{root}/quarantine_events")
    return spark.read.format(TABLE_FORMAT).load(f"{root}/quarantine_events")


def _written_silver(spark: SparkSession, tables_dir: str, root: str) -> str:
    """Stream bronze through the silver rules into a table under ``root``; returns its path."""
    # A pattern, since Spark streams a folder by its plain path but a single file only by a pattern.
    table = table_path(tables_dir, "sensor_readings")
    src = stream_table(spark, f"{table[:-1]}[{table[-1]}]", BRONZE_SCHEMA)
    run_available(silver_stream(src), f"{root}/silver_events", f"{root}/_checkpoint", "silver")
    return f"{root}/silver_events"


def refine_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream bronze through the silver rules into a silver table; return that table."""
    return read_table(spark, _written_silver(spark, tables_dir, work_dir(spark, "silver")), SILVER_SCHEMA)


def deduplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream silver into a table that holds each distinct reading once; return that table."""
    root = work_dir(spark, "unique")
    silver_path = _written_silver(spark, tables_dir, root)
    append_unique(spark, silver_path, f"{root}/unique_readings", f"{root}/_unique_checkpoint")
    return read_table(spark, f"{root}/unique_readings", SILVER_SCHEMA)


def write_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the six event columns as JSON files in a new folder and read them back."""
    root = work_dir(spark, "landing")
    land_events(sensor_readings(spark, tables_dir), f"{root}/lines")
    return read_events(spark, f"{root}/lines", multiline=False)


# --- gold ------------------------------------------------------------------


def machine_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold(spark, tables_dir)


def closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.closed_windows(gold(spark, tables_dir), silver(spark, tables_dir))


def overheating_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.overheating_windows(gold(spark, tables_dir))


def error_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.error_windows(gold(spark, tables_dir))


def first_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.first_windows(gold(spark, tables_dir), 20)


def latest_overheating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.latest_overheating(gold(spark, tables_dir), 5)


def latest_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.latest_errors(gold(spark, tables_dir), 5)


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounting.late_rows(silver(spark, tables_dir, keep=("ingested_at",)))


def stream_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounting.stream_progress(silver(spark, tables_dir, keep=("ingested_at",)))


# --- reports -----------------------------------------------------------------


def layer_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.layer_freshness(sensor_readings(spark, tables_dir), silver(spark, tables_dir), gold(spark, tables_dir))


def health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.health_summary(
        sensor_readings(spark, tables_dir), silver(spark, tables_dir), gold(spark, tables_dir), run_log(spark, tables_dir)
    )


def flow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flow_report(health_summary(spark, tables_dir))


def quality_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quality_funnel(health_summary(spark, tables_dir))


def ingestion_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ingestion_activity(silver(spark, tables_dir))


def approx_active_machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_active_machines(silver(spark, tables_dir)).orderBy("minute")


def temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.temperature_trend(gold(spark, tables_dir))


def vibration_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vibration_trend(gold(spark, tables_dir))


def machine_health_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.machine_health_streaks(gold(spark, tables_dir))


def health_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.health_alerts(gold(spark, tables_dir))


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.run_history(run_log(spark, tables_dir))


def latest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_runs(run_log(spark, tables_dir), 5)


def relanded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings ingested in more than one run (landed again under a new file name)."""
    raw = sensor_readings(spark, tables_dir)
    valid = quality.validate_events(raw).filter("is_valid").select(*raw.columns)
    return reports.relanded_events(valid)


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.arrival_lag(silver(spark, tables_dir, keep=("ingested_at",)))


def run_quality_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run ingest figures rebuilt from bronze: files, rows, valid rows, rejects, running quality.

    Rows are first reduced per run and file (a partial aggregate before the
    shuffle), then per run; the running totals are a window over one row per
    run.
    """
    judged = quality.validate_events(sensor_readings(spark, tables_dir))
    per_file = judged.groupBy("ingested_at", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_valid").alias("valid")
    )
    per_run = per_file.groupBy("ingested_at").agg(
        F.count("source_file").alias("files_added"),
        F.sum("rows").alias("bronze_rows_added"),
        F.sum("valid").alias("silver_rows_added"),
    )
    upto = Window.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_run.select(
            "ingested_at",
            F.col("files_added").cast("long"),
            F.col("bronze_rows_added").cast("long"),
            F.col("silver_rows_added").cast("long"),
            (F.col("bronze_rows_added") - F.col("silver_rows_added")).cast("long").alias("rejected_rows_added"),
            F.sum("bronze_rows_added").over(upto).cast("long").alias("bronze_rows_total"),
            F.sum("silver_rows_added").over(upto).cast("long").alias("silver_rows_total"),
        )
        .withColumn("quality_rate_pct", rate_pct("silver_rows_total", "bronze_rows_total"))
        .orderBy("ingested_at")
    )


def machine_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return machines.machine_utilization(silver(spark, tables_dir))


def vibration_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return machines.vibration_alerts(silver(spark, tables_dir))


def watermark_delay_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounting.watermark_delay_sweep(silver(spark, tables_dir, keep=("ingested_at",)))


def overheating_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.overheating_forecast(gold(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types that the landing files carry, unknown and missing ones included."""
    return drift.schema_drift(drift.landed_records(spark.read.parquet(table_path(tables_dir, "landing_files"))))
