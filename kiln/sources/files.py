"""Which files make up a table, and how some of them are replaced by others.

A stream appends to its table's folder, and the next layer's stream reads the
same files, so none of them can be changed or taken away. To merge small files
or to correct single rows, a rewrite puts new files into a folder of its own
inside the table and then records, in one small file of a log, what they
replace. Readers take the files that nothing has replaced; streams follow the
sink's commit log and never see the rewritten ones.

A rewrite counts from the moment its log entry is there: one that dies earlier
leaves unused files and no change. Run one rewrite of a table at a time.
No file is removed here. Those that ``replaced_files`` lists are no longer read
once the streams behind the table have passed them, so the storage's own
retention can drop them.
"""

from __future__ import annotations

import math
import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.sources.fs import exists

# Storage format of the layer tables. A format whose sink keeps a commit log
# (Parquet through Spark's file sink, or a table format such as Delta Lake
# when installed) gives exactly-once appends and restarts.
TABLE_FORMAT = "parquet"

# Where a stream appends in a table that held rows before. The underscore keeps
# a plain read of the table's folder from listing it.
STREAMED = "_streamed"
REWRITTEN = "_rewritten"
LOG_DDL = "file string, bytes long, added boolean"

# Files that compaction aims for; smaller ones are merged.
FILE_BYTES = 128 * 1024 * 1024


def table_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that make up a table, the one its stream appends to last."""
    streamed = f"{path.rstrip('/')}/{STREAMED}"
    return [path, streamed] if exists(spark, streamed) else [path]


def union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}/{REWRITTEN}/log"


def is_rewritten(spark: SparkSession, path: str) -> bool:
    """Whether any file of the table has ever been replaced."""
    return exists(spark, _log_path(path))


def _log(spark: SparkSession, path: str) -> DataFrame:
    if not is_rewritten(spark, path):
        return spark.createDataFrame([], LOG_DDL)
    return spark.read.schema(LOG_DDL).parquet(_log_path(path))


def _listed(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The committed files of one folder, named relative to the table's; no content is read."""
    base = path.rstrip("/").rsplit("/", 1)[-1]
    name = F.regexp_extract("path", rf"^.*/{re.escape(base)}/(.*)$", 1)
    return spark.read.format("binaryFile").load(folder).select(name.alias("file"), F.col("length").alias("bytes"))


def current_files(spark: SparkSession, path: str) -> DataFrame:
    """The files that hold the table's rows now: ``file``, relative to the table, and ``bytes``."""
    log = _log(spark, path)
    written = [_listed(spark, path, folder) for folder in table_folders(spark, path)]
    return union([*written, log.where("added").drop("added")]).join(log.where("not added"), "file", "left_anti")


def replaced_files(spark: SparkSession, path: str) -> DataFrame:
    """The files that rewrites have replaced: ``file``, ``bytes``."""
    return _log(spark, path).where("not added").drop("added")


def read_files(spark: SparkSession, path: str, schema: T.StructType, files: list[str]) -> DataFrame:
    """The rows of some files of a table, with ``file`` to tell where each row stands."""
    if not files:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("file", T.StringType())]))
    names = {f.rsplit("/", 1)[-1] for f in files}
    if len(names) < len(files):
        raise ValueError(f"two files of {path} share a name")
    rows = spark.read.format(TABLE_FORMAT).schema(schema).load([f"{path.rstrip('/')}/{f}" for f in files])
    return rows.select(*schema.names, F.col("_metadata.file_name").alias("file"))


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a table, each from the file that holds it now."""
    return read_files(spark, path, schema, [r.file for r in current_files(spark, path).collect()]).drop("file")


def replace_files(rows: DataFrame, path: str, replaced: DataFrame) -> None:
    """Let ``rows`` take the place of everything that the ``replaced`` files (``file``, ``bytes``) hold."""
    spark = rows.sparkSession
    folder = f"{path.rstrip('/')}/{REWRITTEN}/data/{uuid.uuid4().hex}"
    rows.write.format(TABLE_FORMAT).save(folder)
    entries = [_listed(spark, path, folder).withColumn("added", F.lit(True)), replaced.withColumn("added", F.lit(False))]
    # One file, so that the whole entry appears at once.
    union(entries).coalesce(1).write.mode("append").parquet(_log_path(path))


def compact_table(spark: SparkSession, path: str, schema: T.StructType, file_bytes: int = FILE_BYTES) -> int:
    """Merge the files below ``file_bytes`` into as few as hold their rows; returns how many were merged.

    Files of full size are left alone, so a run costs what has been written
    since the last one plus at most one file. Rows, repeats included, stay the same.
    """
    small = [r for r in current_files(spark, path).collect() if r.bytes < file_bytes]
    if len(small) < 2:
        return 0
    rows = read_files(spark, path, schema, [r.file for r in small]).drop("file")
    merged = rows.coalesce(math.ceil(sum(r.bytes for r in small) / file_bytes))
    replace_files(merged, path, spark.createDataFrame([(r.file, r.bytes) for r in small], "file string, bytes long"))
    return len(small)
