"""The three incremental layer jobs and the alert feed, as Structured Streaming queries.

Each job reads only what is new since its checkpoint, processes everything
pending with an ``availableNow`` trigger and stops, so an outside scheduler
can start a run every few minutes. Layers talk only through committed
tables: after a crash each one resumes from its own checkpoint.

* bronze: landing JSON files -> bronze, unchanged, bad records kept;
* silver: bronze stream -> normalise, six rules -> silver (stateless);
* gold:   silver stream -> watermark -> per machine and minute metrics
  -> append each window once, when the watermark passes its end;
* alerts: gold stream -> overheating or erroring windows (stateless).

Every query counts the rows it writes with ``observe``; the counts arrive in
the query progress, so a run knows what it added without rescanning tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kiln.config import GoldSettings, Layout, Rules
from kiln.operators.metrics import window_metrics
from kiln.operators.quality import clean_events, from_future, unique_readings
from kiln.operators.reports import alerts
from kiln.schemas import BRONZE_SCHEMA, DATED_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from kiln.session import session_settings
from kiln.sources.files import union
from kiln.sources.fs import exists, local_folder
from kiln.sources.landing import stream_events
from kiln.sources.small_files import LOG_SETTINGS, log_new_files, stream_logged_files
from kiln.sources.tables import TABLE_FORMAT, ensure_layers, stream_table, stream_target

OUTPUT_METRIC = "rows_out"

# State that keeps growing belongs on disk, and each batch should save what it changed, not everything.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class StreamRun:
    """What one ``availableNow`` run of a query did."""

    name: str
    batches: int = 0
    input_rows: int = 0
    output_rows: int = 0
    progress: list = field(default_factory=list)


def _observed_rows(p) -> int:
    metrics = p.observedMetrics or {}
    row = metrics.get(OUTPUT_METRIC)
    if row is None:
        return 0
    if isinstance(row, dict):
        row = list(row.values())
    return int(row[0] or 0)


def _keep_progress(spark: SparkSession, updates: int = 1_000_000) -> None:
    """Let a query keep the progress of every batch of a long catch-up run."""
    key = "spark.sql.streaming.numRecentProgressUpdates"
    if int(spark.conf.get(key, "100")) < updates:
        spark.conf.set(key, str(updates))


def run_available(
    df: DataFrame, path: str, checkpoint: str, name: str, output_mode: str = "append", files_per_batch: int | None = None
) -> StreamRun:
    """Append everything pending to the table at ``path``, then stop.

    Blocks until the query has finished; errors of the query are raised here.
    Each task writes a file of its own, unless ``files_per_batch`` says into
    how many files a batch goes; all tasks still read and transform its rows.
    """
    _keep_progress(df.sparkSession)
    observed = df.observe(OUTPUT_METRIC, F.count(F.lit(1)))
    if files_per_batch:
        observed = observed.repartition(files_per_batch)
    q: StreamingQuery = (
        observed.writeStream.format(TABLE_FORMAT)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(stream_target(df.sparkSession, path))
    )
    q.awaitTermination()
    run = StreamRun(name=name, progress=list(q.recentProgress))
    run.batches = len(run.progress)
    run.input_rows = sum(int(p.numInputRows or 0) for p in run.progress)
    run.output_rows = sum(_observed_rows(p) for p in run.progress)
    return run


PROGRESS_DDL = (
    "batch_id bigint, input_rows bigint, output_rows bigint, watermark timestamp, "
    "state_rows bigint, dropped_by_watermark bigint"
)


def progress_table(run: StreamRun) -> DataFrame:
    """The progress of each finished batch of a run, one row per batch.

    ``watermark`` is the event-time watermark the batch ran under (null
    before the first data); ``dropped_by_watermark`` is Spark's count of late
    input, which it takes after partial aggregation, so it counts groups
    rather than rows.
    """
    from datetime import datetime, timezone

    from pyspark.sql import SparkSession

    rows = []
    for p in run.progress:
        wm = (p.eventTime or {}).get("watermark")
        mark = None
        if wm and not wm.startswith("1970-01-01T00:00:00"):
            mark = datetime.fromisoformat(wm.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
        ops = p.stateOperators or []
        rows.append(
            (
                int(p.batchId),
                int(p.numInputRows or 0),
                _observed_rows(p),
                mark,
                sum(int(o.numRowsTotal) for o in ops) if ops else None,
                sum(int(o.numRowsDroppedByWatermark) for o in ops) if ops else None,
            )
        )
    return SparkSession.getActiveSession().createDataFrame(rows, PROGRESS_DDL)


def _logs_landing(spark: SparkSession, layout: Layout) -> bool:
    """Whether bronze follows the log of landing files: on local disks, unless its stream began without one."""
    begun = exists(spark, layout.checkpoint("bronze")) and not exists(spark, layout.landing_log)
    return not begun and all(local_folder(spark, layout.landing_dir(name)) for name, _ in layout.landing_layouts)


def bronze_stream(spark: SparkSession, layout: Layout, max_files_per_trigger: int | None = None) -> DataFrame:
    """All landing layouts as one stream with ``source_file`` and the batch commit time."""
    if _logs_landing(spark, layout):
        folders = [(local_folder(spark, layout.landing_dir(name)), multiline) for name, multiline in layout.landing_layouts]
        log_new_files(spark, folders, layout.landing_log, max_files_per_trigger)
        df = stream_logged_files(spark, layout.landing_log, one_by_one=max_files_per_trigger is not None)
    else:
        df = union([stream_events(spark, layout.landing_dir(name), multiline, max_files_per_trigger)
                    for name, multiline in layout.landing_layouts])
    # In a micro-batch current_timestamp() is the batch time: one value per run.
    return df.withColumn("ingested_at", F.current_timestamp()).select(*[f.name for f in BRONZE_SCHEMA.fields])


def ingest_bronze(spark: SparkSession, layout: Layout, max_files_per_trigger: int | None = None) -> StreamRun:
    """Landing -> bronze: every record of every new file, unchanged; restartable."""
    ensure_layers(spark, layout)
    with session_settings(spark, LOG_SETTINGS):
        return run_available(
            bronze_stream(spark, layout, max_files_per_trigger), layout.bronze, layout.checkpoint("bronze"), "bronze")


def silver_stream(bronze: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Bronze stream -> silver rows. Stateless, so batch boundaries never change the result."""
    if rules.max_ahead is None:
        return clean_events(bronze, rules)
    return clean_events(bronze, rules, ("ingested_at",)).filter(~from_future(rules.max_ahead)).drop("ingested_at")


def refine_silver(
    spark: SparkSession,
    layout: Layout,
    rules: Rules = Rules(),
    max_files_per_trigger: int | None = None,
    files_per_batch: int | None = None,
) -> StreamRun:
    """Bronze -> silver, for every bronze row committed since the last run.

    With one file in and one file out per batch, gold can follow run by run.
    With ``rules.max_ahead``, valid readings from the future go to the quarantine table instead.
    """
    ensure_layers(spark, layout)
    if rules.max_ahead is not None:
        valid = clean_events(stream_table(spark, layout.bronze, BRONZE_SCHEMA), rules, ("ingested_at",))
        quarantine_future(valid, layout.quarantine, layout.checkpoint("quarantine"), rules.max_ahead)
    pending = stream_table(spark, layout.bronze, BRONZE_SCHEMA, max_files_per_trigger)
    return run_available(
        silver_stream(pending, rules), layout.silver, layout.checkpoint("silver"), "silver", files_per_batch=files_per_batch)


def gold_stream(silver: DataFrame, settings: GoldSettings = GoldSettings()) -> DataFrame:
    """Silver stream -> per machine and window metrics, emitted once per window.

    One watermark covers all machines: the greatest event time seen in earlier
    batches minus the delay. A row still counts while its window is open; once
    the window has been emitted, later rows for it are dropped.
    """
    return window_metrics(silver.withWatermark("event_time", settings.watermark), settings)


def aggregate_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
    settings: GoldSettings = GoldSettings(),
    max_files_per_trigger: int | None = None,
) -> StreamRun:
    """Silver table -> gold table; window state and the watermark live in ``checkpoint``."""
    src = stream_table(spark, silver_path, SILVER_SCHEMA, max_files_per_trigger)
    return run_available(gold_stream(src, settings), gold_path, checkpoint, "gold")


def quarantine_future(readings: DataFrame, path: str, checkpoint: str, max_ahead: str) -> StreamRun:
    """Append the readings dated more than ``max_ahead`` after their ingest to a table of their own."""
    return run_available(readings.filter(from_future(max_ahead)), path, checkpoint, "quarantine")


def guarded_gold(
    spark: SparkSession,
    readings_path: str,
    layout: Layout,
    max_ahead: str = "2 minutes",
    settings: GoldSettings = GoldSettings(),
    max_files_per_trigger: int | None = None,
) -> StreamRun:
    """Valid readings with ``ingested_at`` -> gold, as if those from the future had never arrived.

    The readings are split before the watermark is taken: those from the
    future go to the quarantine table, the others are aggregated. Each part
    has a checkpoint of its own, so a restart repeats neither.
    """
    future = stream_table(spark, readings_path, DATED_SCHEMA)
    quarantine_future(future, layout.quarantine, layout.checkpoint("quarantine"), max_ahead)
    trusted = stream_table(spark, readings_path, DATED_SCHEMA, max_files_per_trigger).filter(~from_future(max_ahead))
    return run_available(gold_stream(trusted, settings), layout.gold, layout.checkpoint("gold"), "gold")


def deduplicate_readings(spark: SparkSession, silver_path: str, unique_path: str, checkpoint: str) -> StreamRun:
    """Silver table -> table of distinct readings, each appended when it is first seen.

    Every reading is remembered in ``checkpoint`` without a time limit, so a
    file that lands again months later adds nothing.
    """
    with session_settings(spark, DISK_STATE):
        src = stream_table(spark, silver_path, SILVER_SCHEMA)
        return run_available(unique_readings(src), unique_path, checkpoint, "unique")


def alert_feed(spark: SparkSession, gold_path: str, alerts_path: str, checkpoint: str) -> StreamRun:
    """Gold table -> alert table, appending each alerting window once as gold emits it."""
    src = stream_table(spark, gold_path, GOLD_SCHEMA)
    return run_available(alerts(src), alerts_path, checkpoint, "alerts")


__all__ = [
    "StreamRun",
    "aggregate_gold",
    "alert_feed",
    "bronze_stream",
    "deduplicate_readings",
    "guarded_gold",
    "progress_table",
    "gold_stream",
    "ingest_bronze",
    "refine_silver",
    "run_available",
    "silver_stream",
]
