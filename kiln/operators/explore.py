"""First-look views over raw readings: projections, heat filters, per-machine counts, top-n.

These read bronze exactly as ingested; no validity rule applies, so corrupt
rows, NaN and 999 faults show up as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.config import HOT_FILTER_THRESHOLD, HOT_FLAG_THRESHOLD
from kiln.schemas import EVENT_FIELDS, SILVER_SCHEMA


def select_readings(raw: DataFrame) -> DataFrame:
    """Machine, temperature, status and the timestamp text, every row."""
    return raw.select("machine_id", "temperature", "status", "timestamp")


def hot_readings(raw: DataFrame, threshold: float = HOT_FILTER_THRESHOLD) -> DataFrame:
    """Raw rows strictly hotter than ``threshold``; NaN counts as hotter than everything."""
    return raw.filter(F.col("temperature") > F.lit(float(threshold)))


def flag_hot(raw: DataFrame, threshold: float = HOT_FLAG_THRESHOLD) -> DataFrame:
    """Machine, temperature and a never-null ``is_hot`` (a missing temperature is not hot)."""
    return raw.select(
        "machine_id",
        "temperature",
        F.coalesce(F.col("temperature") > F.lit(float(threshold)), F.lit(False)).alias("is_hot"),
    )


def machine_summary(raw: DataFrame) -> DataFrame:
    """Raw mean temperature and row count per machine id; the null id is one group.

    The mean is Spark's double ``avg`` so a NaN reading makes it NaN, as a raw
    look at the data should show.
    """
    return (
        raw.groupBy("machine_id")
        .agg(F.avg("temperature").alias("avg_temperature"), F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.col("machine_id").asc_nulls_first())
    )


def machine_counts(raw: DataFrame) -> DataFrame:
    """Raw rows per machine id, null id first."""
    return raw.groupBy("machine_id").count().orderBy(F.col("machine_id").asc_nulls_first())


def _tie_breakers() -> list:
    return [F.col(c).asc_nulls_first() for c in ("machine_id", "temperature", "humidity", "vibration", "status")]


def latest_raw(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the greatest timestamp *text* (so ``abc`` outranks every date)."""
    return (
        raw.select(*EVENT_FIELDS)
        .orderBy(F.col("timestamp").desc_nulls_last(), *_tie_breakers())
        .limit(n)
    )


def latest_readings(silver: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent valid readings by event time."""
    return (
        silver.select(*[f.name for f in SILVER_SCHEMA.fields])
        .orderBy(F.col("event_time").desc_nulls_last(), *_tie_breakers())
        .limit(n)
    )
