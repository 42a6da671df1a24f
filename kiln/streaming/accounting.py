"""Exact accounting of what the watermarked gold stream keeps, drops and emits.

Replays the gold stream's event-time rules in batch over silver rows that
carry their ingest run (``ingested_at``; rows of one run form one
micro-batch, runs in ascending order):

* the watermark of a batch is the greatest event time of all *earlier*
  batches minus the delay (none for the first batch);
* a row is dropped when its window has already ended by that watermark
  (``window_end <= watermark``); a row older than the watermark whose window
  is still open still counts;
* after batch *i* every window ending at or before the greatest event time
  through *i* minus the delay has been emitted.

Silver is read at most twice: rows are reduced to one row per run, the
running maximum is taken over that small table, and it is joined back by
broadcast when its size allows. The ordered windows run over per-run and
per-minute tables, whose sizes grow with elapsed time, not with the number
of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.config import GoldSettings
from kiln.functions.time import minute_start, plus_minutes
from kiln.operators.metrics import window_metrics
from kiln.schemas import GOLD_COLUMNS
from kiln.session import broadcast_if_small, materialize

BATCH = "ingested_at"


def delay_minutes(settings: GoldSettings) -> int:
    amount, unit = settings.watermark.split()
    if not unit.startswith("minute"):
        raise ValueError(f"watermark delay must be given in minutes, got {settings.watermark!r}")
    return int(amount)


def batch_watermarks(silver: DataFrame, settings: GoldSettings = GoldSettings()) -> DataFrame:
    """Per batch: its valid rows, its own maximum, the watermark it runs under, and the mark after it.

    ``closed_through`` is the latest window end emitted once the batch is done.
    """
    delay = delay_minutes(settings)
    per_batch = silver.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("input_rows"), F.max("event_time").alias("batch_max")
    )
    ordered = Window.orderBy(BATCH)
    return per_batch.select(
        BATCH,
        "input_rows",
        plus_minutes(F.max("batch_max").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), -delay).alias(
            "watermark"
        ),
        plus_minutes(F.max("batch_max").over(ordered.rowsBetween(Window.unboundedPreceding, 0)), -delay).alias(
            "closed_through"
        ),
    )


def _marked(silver: DataFrame, marks: DataFrame) -> DataFrame:
    """Silver rows with their batch watermark, window end and late flag."""
    window_end = plus_minutes(minute_start("event_time"), 1)
    return (
        silver.join(marks.select(BATCH, "watermark"), BATCH, "inner")
        .withColumn("_window_end", window_end)
        .withColumn("_late", F.coalesce(F.col("_window_end") <= F.col("watermark"), F.lit(False)))
    )


def _marks(silver: DataFrame, settings: GoldSettings) -> DataFrame:
    """The per-batch table, materialised once and broadcast when its size allows."""
    return broadcast_if_small(batch_watermarks(silver, settings))


def _final_bound(marks: DataFrame) -> Column:
    """The last watermark of the stream, as a scalar over the per-batch table."""
    return marks.select(F.max("closed_through")).scalar()


def late_rows(silver: DataFrame, settings: GoldSettings = GoldSettings()) -> DataFrame:
    """Valid rows the stream drops because their window was already emitted, with the batch watermark."""
    return _marked(silver, _marks(silver, settings)).filter("_late").select(
        "machine_id", "event_time", BATCH, "watermark"
    )


def kept_rows(silver: DataFrame, settings: GoldSettings = GoldSettings()) -> DataFrame:
    """Valid rows that reach the gold aggregation."""
    return _marked(silver, _marks(silver, settings)).filter(~F.col("_late")).drop("watermark", "_window_end", "_late")


def gold_as_streamed(silver: DataFrame, settings: GoldSettings = GoldSettings()) -> DataFrame:
    """The final gold table of the stream: kept rows, windows closed by the final watermark."""
    marks = _marks(silver, settings)
    kept = _marked(silver, marks).filter(~F.col("_late")).drop("watermark", "_window_end", "_late")
    return window_metrics(kept, settings).filter(F.col("window_end") <= _final_bound(marks)).select(*GOLD_COLUMNS)


def stream_progress(silver: DataFrame, settings: GoldSettings = GoldSettings()) -> DataFrame:
    """Per batch: rows read, the watermark, rows dropped as late and windows emitted after it.

    Silver is read twice: once for the per-batch marks, once to reduce the
    marked rows to cells of (batch, machine, window end, late). Late counts
    and the final gold windows both come from the cells, which are far fewer
    than rows. Windows emitted by batch *i* are the final windows ending in
    ``(closed_through[i-1], closed_through[i]]``; they are counted by merging
    the per-batch marks with the per-window-end counts in one ordered pass.
    """
    marks = _marks(silver, settings)
    cells = materialize(
        _marked(silver, marks)
        .groupBy(BATCH, "machine_id", F.col("_window_end").alias("window_end"), "_late")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    late = cells.filter("_late").groupBy(BATCH).agg(F.sum("rows").alias("late_rows"))
    ends = (
        cells.filter(~F.col("_late") & (F.col("window_end") <= _final_bound(marks)))
        .select("machine_id", "window_end")
        .distinct()
        .groupBy("window_end")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Window ends sort before a batch mark at the same instant: "<=" is inclusive.
    timeline = ends.select(
        F.col("window_end").alias("t"), F.lit(0).alias("kind"), "n", F.lit(None).cast("timestamp").alias(BATCH)
    ).unionByName(
        marks.select(F.col("closed_through").alias("t"), F.lit(1).alias("kind"), F.lit(0).cast("long").alias("n"), BATCH)
    )
    ordered = Window.orderBy("t", "kind", BATCH)
    emitted_upto = (
        timeline.withColumn("cum", F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .filter(F.col("kind") == 1)
        .select(BATCH, "cum")
    )
    per_batch = emitted_upto.withColumn(
        "windows_emitted",
        F.col("cum") - F.coalesce(F.lag("cum").over(Window.orderBy(BATCH)), F.lit(0)),
    )
    return (
        marks.join(per_batch.select(BATCH, "windows_emitted"), BATCH, "left")
        .join(late, BATCH, "left")
        .select(
            BATCH,
            F.col("input_rows").cast("long"),
            "watermark",
            F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
            F.coalesce("windows_emitted", F.lit(0)).cast("long").alias("windows_emitted"),
        )
        .orderBy(BATCH)
    )


SWEPT_DELAYS = (1, 2, 5, 10, 20, 30, 60, 120)


def watermark_delay_sweep(silver: DataFrame, delays: tuple[int, ...] = SWEPT_DELAYS) -> DataFrame:
    """What the gold stream would drop, and how long its windows would wait, for each delay in minutes.

    One pass answers all delays. What decides about a row is how far its
    window's end lay behind the greatest event time of earlier runs: it is
    dropped under every delay up to that distance. Rows are therefore reduced
    to one row per machine and window with the number of delays that would
    have dropped them. The rest works on one row per minute and delay.

    A window's emission delay is the ingest time of the run that closes it
    minus the window's end. Median and 95th percentile are the smallest delays
    that so many windows do not exceed; null without windows.
    """
    delays = tuple(sorted(delays))
    candidates = F.array(*(F.lit(d).cast("int") for d in delays))
    runs = Window.orderBy(BATCH)
    reached = silver.groupBy(BATCH).agg(F.max("event_time").alias("batch_max")).select(
        BATCH, F.max("batch_max").over(runs.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max("batch_max").over(runs.rowsBetween(Window.unboundedPreceding, 0)).alias("through"))
    marks = broadcast_if_small(reached)

    end = plus_minutes(minute_start("event_time"), 1)
    dropped_by = F.size(F.filter(candidates, lambda d: F.coalesce(
        F.col("window_end") + F.make_interval(mins=d) <= F.col("before"), F.lit(False))))
    rows = silver.join(marks, BATCH).select("machine_id", end.alias("window_end"), "before").withColumn("level", dropped_by)
    windows = rows.groupBy("machine_id", "window_end").agg(
        F.min("level").alias("level"), *(F.count_if(F.col("level") > i).alias(f"dropped_{i}") for i in range(len(delays))))
    minutes = materialize(windows.groupBy("window_end", "level").agg(
        F.count(F.lit(1)).alias("windows"), *(F.sum(f"dropped_{i}").alias(f"dropped_{i}") for i in range(len(delays)))))

    each = F.inline(F.array(*(F.struct(F.lit(d).cast("int").alias("delay_minutes"), F.lit(i).alias("i"),
                                       F.col(f"dropped_{i}").alias("dropped")) for i, d in enumerate(delays))))
    swept = minutes.select("window_end", "level", "windows", each)
    due = F.col("window_end") + F.make_interval(mins=F.col("delay_minutes"))
    waiting = swept.filter("level <= i").select(
        "delay_minutes", due.alias("at"), F.lit(0).alias("is_run"), "window_end", "windows", F.lit(None).cast("timestamp").alias(BATCH))
    closing = marks.select(
        F.explode(candidates).alias("delay_minutes"), F.col("through").alias("at"), F.lit(1).alias("is_run"),
        F.lit(None).cast("timestamp").alias("window_end"), F.lit(0).cast("long").alias("windows"), BATCH)
    # The first run that reached a time is the earliest of all runs that stand at it or later.
    later = Window.partitionBy("delay_minutes").orderBy(F.desc("at"), F.desc("is_run"))
    seconds = (F.unix_micros("closed_at") - F.unix_micros("window_end")) / F.lit(1_000_000.0)
    emitted = waiting.unionByName(closing).withColumn(
        "closed_at", F.min(BATCH).over(later.rowsBetween(Window.unboundedPreceding, 0))
    ).filter("is_run = 0 AND closed_at IS NOT NULL").select("delay_minutes", "windows", seconds.alias("seconds"))
    delay = Window.partitionBy("delay_minutes")
    ranked = emitted.withColumns({"upto": F.sum("windows").over(delay.orderBy("seconds")),
                                  "total": F.sum("windows").over(delay)})
    figures = ranked.groupBy("delay_minutes").agg(
        F.sum("windows").alias("emitted_windows"),
        F.min(F.when(F.col("upto") * 2 >= F.col("total"), F.col("seconds"))).alias("median_emission_seconds"),
        F.min(F.when(F.col("upto") * 100 >= F.col("total") * 95, F.col("seconds"))).alias("p95_emission_seconds"))
    dropped = swept.groupBy("delay_minutes").agg(F.sum("dropped").alias("dropped_rows"))
    every = silver.sparkSession.createDataFrame([(d,) for d in delays], "delay_minutes int")
    return every.join(dropped, "delay_minutes", "left").join(figures, "delay_minutes", "left").select(
        "delay_minutes", F.coalesce("dropped_rows", F.lit(0)).alias("dropped_rows"),
        F.coalesce("emitted_windows", F.lit(0)).alias("emitted_windows"), "median_emission_seconds",
        "p95_emission_seconds").orderBy("delay_minutes")
