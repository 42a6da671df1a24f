"""Per-machine one-minute window metrics: the gold layer and its views.

``window_metrics`` is one transform for both modes. On a stream it is the
stateful aggregate behind the gold table (with a watermark set upstream);
in batch it rebuilds every window at once. Means are exact decimal means, so
the batch and streaming results agree bit for bit however rows were split.

The aggregation is a plain ``groupBy`` on (machine, window): Spark runs a
partial aggregate in every task before the shuffle, so a machine that sends
a third of all rows still ships only one partial row per task and window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.config import GoldSettings
from kiln.functions.numeric import exact_mean_double
from kiln.functions.time import plus_minutes
from kiln.schemas import GOLD_COLUMNS


def window_metrics(
    silver: DataFrame, settings: GoldSettings = GoldSettings(), more: dict[str, Column] | None = None
) -> DataFrame:
    """Aggregate silver rows per exact ``machine_id`` and tumbling window of ``event_time``.

    Windows are epoch-aligned and half-open; a window without rows yields no
    row. ``error_count`` counts rows whose status is ``error`` (silver status
    is already lower-case) and is 0, never null. ``more`` names further
    aggregates, whose columns follow.
    """
    more = more or {}
    agg = silver.groupBy(F.col("machine_id"), F.window(F.col("event_time"), settings.window)).agg(
        exact_mean_double("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        exact_mean_double("vibration").alias("avg_vibration"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("status") == "error").alias("error_count"),
        *(value.alias(name) for name, value in more.items()),
    )
    return flag_overheating(agg, settings.overheat_threshold, *more)


def flag_overheating(metrics: DataFrame, threshold: float = 85.0, *more: str) -> DataFrame:
    """Flatten the window struct and add ``is_overheating = max_temperature > threshold``."""
    return metrics.select(
        "machine_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "avg_temperature",
        "max_temperature",
        "avg_vibration",
        "event_count",
        "error_count",
        (F.col("max_temperature") > F.lit(float(threshold))).alias("is_overheating"),
        *more,
    )


def closed_windows(gold: DataFrame, silver: DataFrame, delay_minutes: int = 2) -> DataFrame:
    """Windows the final watermark has closed: ``window_end <= max(event_time) - delay``.

    This is what the streaming gold table holds when no row arrived late.
    The bound is a scalar subquery, computed once before the filter runs.
    """
    bound = silver.select(plus_minutes(F.max("event_time"), -delay_minutes)).scalar()
    return gold.filter(F.col("window_end") <= bound).select(*GOLD_COLUMNS)


def overheating_windows(gold: DataFrame) -> DataFrame:
    """Windows flagged as overheating."""
    return gold.filter(F.col("is_overheating"))


def error_windows(gold: DataFrame) -> DataFrame:
    """Windows with at least one error reading, by window start then machine."""
    return gold.filter(F.col("error_count") > 0).orderBy("window_start", "machine_id")


def first_windows(gold: DataFrame, n: int = 20) -> DataFrame:
    """The earliest ``n`` windows by start, then machine (a top-k, no full sort)."""
    return gold.orderBy("window_start", "machine_id").limit(n)


def latest_overheating(gold: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent overheating windows; ties by machine."""
    return overheating_windows(gold).orderBy(F.col("window_start").desc(), F.col("machine_id").asc()).limit(n)


def latest_errors(gold: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent windows with errors; ties by machine."""
    return (
        gold.filter(F.col("error_count") > 0)
        .orderBy(F.col("window_start").desc(), F.col("machine_id").asc())
        .limit(n)
    )
