"""Layer tables: typed batch and streaming reads, appends, setup and SQL views.

Layers are Parquet folders written by Spark's file sink. The sink keeps a
commit log (``_spark_metadata``) that readers trust, which is what makes a
restarted stream add no row twice. A folder therefore has exactly one
writer: the streaming layers are written only by their query, and the run
log only by batch appends.

A commit log hides every file it does not name. A layer that held rows before
its first stream therefore keeps them where they are, without a log, and its
stream appends to a folder of its own inside; reads return both. They also
follow rewrites of single files (``kiln.sources.files``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kiln.config import Layout
from kiln.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, RUN_LOG_SCHEMA, SILVER_SCHEMA
from kiln.sources.files import (
    STREAMED, TABLE_FORMAT, compact_table, is_rewritten, read_current, table_folders, union)
from kiln.sources.fs import exists, holds_data, mkdirs

COMMIT_LOG = "_spark_metadata"

LAYER_SCHEMAS = {
    "bronze": BRONZE_SCHEMA,
    "silver": SILVER_SCHEMA,
    "gold": GOLD_SCHEMA,
    "runs": RUN_LOG_SCHEMA,
}

VIEW_NAMES = {
    "bronze": "bronze_events",
    "silver": "silver_events",
    "gold": "gold_machine_metrics",
    "runs": "pipeline_runs",
}


def layer_path(layout: Layout, layer: str) -> str:
    return {"bronze": layout.bronze, "silver": layout.silver, "gold": layout.gold, "runs": layout.runs}[layer]


def stream_target(spark: SparkSession, path: str) -> str:
    """The folder a stream into the table at ``path`` writes to."""
    return table_folders(spark, path)[-1]


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Batch snapshot of a table with its fixed schema; empty when the folder is missing.

    Any other read error is raised, never mistaken for an empty table.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    if is_rewritten(spark, path):
        return read_current(spark, path, schema)
    reader = spark.read.format(TABLE_FORMAT).schema(schema)
    return union([reader.load(folder) for folder in table_folders(spark, path)])


def read_layer(spark: SparkSession, layout: Layout, layer: str) -> DataFrame:
    return read_table(spark, layer_path(layout, layer), LAYER_SCHEMAS[layer])


def stream_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Newly committed rows of a table, as a stream; ``path`` is a folder or a pattern."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return union([r.format(TABLE_FORMAT).load(folder) for folder in table_folders(spark, path)])


def compact_layers(spark: SparkSession, layout: Layout) -> dict[str, int]:
    """Merge the small files of bronze, silver and gold; returns how many files each had merged.

    Call it between runs, after each or once a day. The streams go on reading
    the files they have always read, so a later run neither loses nor repeats
    a row; batch reads and reports open the merged files instead.
    """
    return {layer: compact_table(spark, layer_path(layout, layer), LAYER_SCHEMAS[layer])
            for layer in ("bronze", "silver", "gold")}


def append_rows(df: DataFrame, path: str) -> None:
    """Batch append to a table that has no streaming writer (the run log)."""
    df.write.mode("append").format(TABLE_FORMAT).save(path)


def ensure_layers(spark: SparkSession, layout: Layout) -> list[str]:
    """Make every layer folder and the landing folders exist; never touches existing data.

    A missing folder is created empty; the files of an existing one are left
    exactly as they are. A layer with rows that no stream wrote gets a folder
    for its stream inside. Returns the folders that were created. Safe to repeat.
    """
    created = []
    for layer in (layout.bronze, layout.silver, layout.gold):
        streamed = f"{layer}/{STREAMED}"
        logged = exists(spark, f"{layer}/{COMMIT_LOG}") or exists(spark, streamed)
        if exists(spark, layer) and not logged and holds_data(spark, layer):
            mkdirs(spark, streamed)
            created.append(streamed)
    folders = [layout.bronze, layout.silver, layout.gold, layout.runs]
    folders += [layout.landing_dir(name) for name, _ in layout.landing_layouts]
    for folder in folders:
        if not exists(spark, folder):
            mkdirs(spark, folder)
            created.append(folder)
    return created


def layer_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rows per layer (``layer``, ``row_count``); a missing layer counts 0.

    One count per table, each planned as a scalar subquery of a single row.
    """
    from pyspark.sql import functions as F

    counts = [
        F.struct(F.lit(layer).alias("layer"), read_layer(spark, layout, layer).select(F.count(F.lit(1))).scalar().alias("row_count"))
        for layer in LAYER_SCHEMAS
    ]
    return spark.range(1).select(F.inline(F.array(*counts)))


def register_views(spark: SparkSession, layout: Layout) -> None:
    """Expose the four layers and the one-row ``pipeline_health`` view to SQL.

    Views made from a DataFrame keep the file list of the moment, so call
    this again after every run.
    """
    from kiln.operators.reports import health_summary

    frames = {layer: read_layer(spark, layout, layer) for layer in LAYER_SCHEMAS}
    for layer, df in frames.items():
        df.createOrReplaceTempView(VIEW_NAMES[layer])
    health_summary(frames["bronze"], frames["silver"], frames["gold"], frames["runs"]).createOrReplaceTempView(
        "pipeline_health"
    )
