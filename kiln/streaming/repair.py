"""Putting late readings back into gold.

The gold stream emits a window once. A reading that arrives after that stays
in silver and is missing from gold for good. The repair compares gold with
silver: a closed window whose silver rows outnumber the ones gold counted is
worked out again, and replaces the old row or fills the gap. Only the gold
files that hold such a window are written anew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.config import GoldSettings, Layout
from kiln.operators.metrics import closed_windows, window_metrics
from kiln.schemas import GOLD_COLUMNS, GOLD_SCHEMA
from kiln.session import materialize
from kiln.sources.files import current_files, read_files, replace_files
from kiln.sources.tables import read_layer
from kiln.streaming.accounting import delay_minutes
from kiln.streaming.layers import aggregate_gold

WINDOW = ["machine_id", "window_start"]


def repair_gold(
    silver: DataFrame, gold_path: str, settings: GoldSettings = GoldSettings(), since: datetime | None = None
) -> DataFrame:
    """Correct or add every closed window that late readings belong to; returns these windows.

    The result has gold's columns and ``late_rows``, the readings regained.
    The gold stream must have read all of ``silver`` before, so that it emits
    none of these windows itself later. With ``since``, only windows from then
    on are looked at, which spares reading older silver. Minutes that have been
    merged into hours are left alone. A second repair finds nothing to do.
    """
    spark = silver.sparkSession
    recent = silver if since is None else silver.filter(F.col("event_time") >= F.lit(since))
    full = closed_windows(window_metrics(recent, settings), recent, delay_minutes(settings))
    if since is not None:
        full = full.filter(F.col("window_start") >= F.lit(since))
    files = current_files(spark, gold_path).withColumn("name", F.substring_index("file", "/", -1))
    gold = read_files(spark, gold_path, GOLD_SCHEMA, [r.file for r in files.collect()])
    hours = gold.filter("window_end >= window_start + INTERVAL 1 HOUR").select("machine_id", F.col("window_start").alias("hour"))
    full = full.withColumn("hour", F.date_trunc("hour", "window_start")).join(hours, ["machine_id", "hour"], "left_anti")
    counted = gold.select(*WINDOW, F.col("event_count").alias("counted"), "file")
    late = F.col("event_count") - F.coalesce("counted", F.lit(0))
    fixed = materialize(full.join(counted, WINDOW, "left").withColumn("late_rows", late).filter("late_rows > 0"))
    if not fixed.isEmpty():
        touched = files.join(fixed.select(F.col("file").alias("name")).distinct(), "name", "left_semi").drop("name")
        kept = read_files(spark, gold_path, GOLD_SCHEMA, [r.file for r in touched.collect()]).drop("file")
        rows = kept.join(fixed.select(*WINDOW), WINDOW, "left_anti").select(*GOLD_COLUMNS)
        replace_files(rows.unionByName(fixed.select(*GOLD_COLUMNS)), gold_path, touched)
    return fixed.select(*GOLD_COLUMNS, "late_rows")


def repair_layers(
    spark: SparkSession, layout: Layout, settings: GoldSettings = GoldSettings(), since: datetime | None = None
) -> DataFrame:
    """Let the gold stream catch up with silver, then repair gold. Call it between runs."""
    aggregate_gold(spark, layout.silver, layout.gold, layout.checkpoint("gold"), settings)
    return repair_gold(read_layer(spark, layout, "silver"), layout.gold, settings, since)
