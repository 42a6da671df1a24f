"""How machines behave over their whole history: time in each state, and vibration beyond the usual.

One machine may send a large share of all readings, so none has its readings
gathered in one place: timelines are cut into slices of an hour that are
joined again at their ends, and quartiles come from counts of values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.time import minute_start, plus_minutes
from kiln.session import broadcast_if_small

# When a machine reports several states at one instant, the last of these counts.
STATES = ("running", "idle", "error")

SLICE_SECONDS = 3600
# Readings that a slice, or a task of slices, should hold at most.
SLICE_READINGS = 500_000
MICROS = 1_000_000


def _stretches(start: str, end: str, state: str, max_gap_seconds: int) -> list[Column]:
    """Sums over stretches between instants: microseconds in each state, and silences."""
    length = F.col(end) - F.col(start)
    counts = length <= max_gap_seconds * MICROS
    sums = [F.coalesce(F.sum(F.when(counts & (F.col(state) == s), length)), F.lit(0)).alias(s) for s in STATES]
    return [*sums, F.count_if(length > max_gap_seconds * MICROS).alias("silences")]


def _slicing(silver: DataFrame, slice_seconds: int) -> tuple[int, int]:
    """Microseconds in a slice, fewer where a machine sends very many readings, and how many tasks the slices need."""
    hours = silver.groupBy("machine_id", F.floor(F.unix_micros("event_time") / (slice_seconds * MICROS)).alias("slice")).count()
    busiest, total = hours.agg(F.max("count"), F.sum("count")).first()
    return slice_seconds * MICROS // -(-(busiest or 1) // SLICE_READINGS), -(-(total or 1) // SLICE_READINGS)


def machine_utilization(
    silver: DataFrame, max_gap_seconds: int = 300, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Seconds that each machine ran, idled or was in error, and how often it fell silent.

    A state lasts until the machine's next instant. A longer stretch than
    ``max_gap_seconds`` is a silence and counts for no state. Repeated rows
    and the order of arrival change nothing; a machine with one reading has zeros.
    Timelines are cut into slices of ``slice_seconds`` or less, which bounds what a task holds.
    """
    at = F.unix_micros("event_time")
    width, tasks = _slicing(silver, slice_seconds)
    tasks = max(tasks, silver.sparkSession.sparkContext.defaultParallelism)
    sliced = silver.select(
        "machine_id", F.floor(at / width).alias("slice"), at.alias("at"),
        F.array_position(F.array(*map(F.lit, STATES)), F.col("status")).alias("rank"))
    # Dealt out once: grouping, ordering and summing a slice all happen where its rows are. The number of
    # tasks is given, as Spark would otherwise merge small shuffled parts whose rows need far more room here.
    instants = (
        sliced.repartition(tasks, "machine_id", "slice").groupBy("machine_id", "slice", "at")
        .agg(F.element_at(F.array(*map(F.lit, STATES)), F.max("rank").cast("int")).alias("state")))
    timeline = Window.partitionBy("machine_id", "slice").orderBy("at")
    slices = instants.withColumn("next", F.lead("at").over(timeline)).groupBy("machine_id", "slice").agg(
        *_stretches("at", "next", "state", max_gap_seconds),
        F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("state", "at").alias("last_state"))
    # One row for each machine and slice: the stretch from its last instant to the next slice's first.
    following = F.lead("first").over(Window.partitionBy("machine_id").orderBy("slice"))
    across = slices.withColumn("following", following).groupBy("machine_id").agg(
        *(F.sum(c).alias(f"within_{c}") for c in (*STATES, "silences")),
        *_stretches("last", "following", "last_state", max_gap_seconds))
    return across.select(
        "machine_id",
        *(((F.col(f"within_{s}") + F.col(s)) / F.lit(float(MICROS))).alias(f"{s}_seconds") for s in STATES),
        (F.col("within_silences") + F.col("silences")).alias("silences"))


def vibration_limits(silver: DataFrame, spread: float = 3.0) -> DataFrame:
    """Per machine ``vibration_limit``: the upper quartile plus ``spread`` times the quartiles' distance.

    A quartile is the smallest value that at least a quarter, or three
    quarters, of the machine's rows do not exceed: exact, from counts of values.
    """
    counts = silver.groupBy("machine_id", "vibration").agg(F.count(F.lit(1)).alias("n"))
    machine = Window.partitionBy("machine_id")
    upto, total = F.sum("n").over(machine.orderBy("vibration")), F.sum("n").over(machine)
    quartiles = counts.select("machine_id", "vibration", (4 * upto).alias("upto"), total.alias("total")).groupBy(
        "machine_id").agg(F.min(F.when(F.col("upto") >= F.col("total"), F.col("vibration"))).alias("q1"),
                          F.min(F.when(F.col("upto") >= 3 * F.col("total"), F.col("vibration"))).alias("q3"))
    return quartiles.select("machine_id", (F.col("q3") + spread * (F.col("q3") - F.col("q1"))).alias("vibration_limit"))


def vibration_alerts(silver: DataFrame, spread: float = 3.0, tolerance: float = 1e-6) -> DataFrame:
    """Minutes in which a machine vibrated beyond its own limit, with the peak and the number of such readings.

    A reading must exceed the limit by more than ``tolerance``, so that the
    rounding of the limit itself raises no alert.
    """
    limits = broadcast_if_small(vibration_limits(silver, spread))
    # The highest reading of a window with a spike is a spike, so the others are not needed.
    spikes = silver.select("machine_id", "event_time", "vibration").join(limits, "machine_id").filter(
        F.col("vibration") > F.col("vibration_limit") + tolerance)
    return spikes.groupBy("machine_id", minute_start("event_time").alias("window_start"), "vibration_limit").agg(
        F.max("vibration").alias("max_vibration"), F.count(F.lit(1)).alias("spike_count")
    ).select("machine_id", "window_start", plus_minutes("window_start", 1).alias("window_end"), "max_vibration",
             "spike_count", "vibration_limit")
