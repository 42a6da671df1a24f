"""Landing folders of any number of files: which files are there, and the records they hold.

Spark's file source keeps an entry for every file of a folder in the driver,
which a few hundred thousand files fill. Here the files of a local or mounted
folder are rows of a table: one task walks the folder and passes each path on,
others open the files, and Spark parses what they hold. Nothing grows with the
folder but these tables.

A stream follows a log of the files found so far. Each run adds those that are
new as one file, so they appear in the log together and once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.schemas import EVENT_SCHEMA
from kiln.session import LISTING_TASKS_PER_CORE
from kiln.sources.fs import mkdirs

# A piece of a file: files of JSON Lines are cut, so that many tasks can read a large one.
PIECE_DDL = "path string, start long, size long, indented boolean, modified_at double"
PIECE_BYTES = 16 * 1024 * 1024
# Rows and text handed on at once.
BATCH_ROWS = 10_000
BATCH_BYTES = 4_000_000

# Numbers with a fraction or an exponent where an event has text. In quotes they keep their digits.
NUMBER_AS_TEXT = (rf'("(?:{"|".join(f.name for f in EVENT_SCHEMA if f.dataType == T.StringType())})"\s*:\s*)'
                  r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+))(?=\s*[,}])")

# Row groups of the log and how much of it one task gets: some thousand files to open.
LOG_ROWS = 2_000
LOG_SETTINGS = {"spark.sql.files.maxPartitionBytes": "256k"}


def _hidden(name: str) -> bool:
    """Names that Spark's readers skip: unfinished and auxiliary files."""
    return name.startswith(".") or name.endswith("._COPYING_") or (name.startswith("_") and "=" not in name)


def _walk(folder: str) -> Iterator[os.DirEntry]:
    folders = [folder]
    while folders:
        with os.scandir(folders.pop()) as entries:
            for entry in entries:
                if _hidden(entry.name):
                    continue
                if entry.is_dir():
                    folders.append(entry.path)
                else:
                    yield entry


def _list_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in PIECE_DDL.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column) for column in zip(*rows)], names)

    for batch in batches:
        for folder in batch.to_pylist():
            rows = []
            for entry in _walk(folder["path"]):
                try:
                    status = entry.stat()
                except FileNotFoundError:  # moved away meanwhile, or a dangling link
                    continue
                step = max(1, status.st_size) if folder["indented"] else PIECE_BYTES
                rows += [(entry.path, start, min(step, status.st_size - start), folder["indented"], status.st_mtime)
                         for start in range(0, status.st_size, step)]
                if len(rows) >= BATCH_ROWS:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)


def list_pieces(spark: SparkSession, folders: list[tuple[str, bool]]) -> DataFrame:
    """The pieces of all files that are not empty, at any depth under local folders, each given with its layout."""
    return spark.createDataFrame(folders, "path string, indented boolean").mapInArrow(_list_pieces, PIECE_DDL)


def _read_piece(piece: dict) -> bytes:
    """An indented file, or the lines of a JSON Lines file that start within the piece."""
    with open(piece["path"], "rb") as file:
        if piece["indented"]:
            return file.read()
        end = piece["start"] + piece["size"]
        if piece["start"]:
            file.seek(piece["start"] - 1)
            file.readline()
        data = file.read(max(0, end - file.tell()))
        return data + file.readline() if data and not data.endswith(b"\n") else data


def _decode(data: bytes, indented: bool) -> str:
    """The text of a piece. A record that is not valid text becomes one that is not valid JSON."""
    try:
        return data.decode(json.detect_encoding(data))
    except UnicodeDecodeError:
        return "?" if indented else "\n".join(_decode(line, True) for line in data.splitlines())


def _read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        files, layouts, texts = zip(*rows)
        return pa.record_batch({"source_file": pa.array(files), "indented": pa.array(layouts), "text": pa.array(texts)})

    for batch in batches:
        rows, size = [], 0
        for piece in batch.to_pylist():
            text = _decode(_read_piece(piece), piece["indented"])
            rows.append((f"file:{piece['path']}", piece["indented"], text))
            size += len(text)
            if size >= BATCH_BYTES:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)


def read_pieces(pieces: DataFrame) -> DataFrame:
    """The events in pieces of files, with ``source_file``, as Spark's own JSON reader gives them."""
    texts = F.when(F.col("indented"), F.array("text")).otherwise(F.split("text", "\r\n|\r|\n"))
    records = (pieces.mapInArrow(_read_pieces, "source_file string, indented boolean, text string")
               .select("source_file", F.explode(texts).alias("record")).filter(F.col("record").rlike(r"[^ \t\r\n]")))
    # A list of objects counts as that many records, any other list as one bad record.
    listed = F.from_json("record", "array<string>")
    objects = F.when(F.forall(listed, lambda item: item.startswith("{")), listed).otherwise(
        F.array(F.lit(None).cast("string")))
    items = F.when(F.col("record").rlike(r"^\s*\["), objects).otherwise(F.array("record"))
    items = F.transform(items, lambda item: F.regexp_replace(item, NUMBER_AS_TEXT, '$1"$2"'))
    return records.select("source_file", F.inline(F.transform(items, lambda item: F.from_json(item, EVENT_SCHEMA))))


def read_folder(spark: SparkSession, folder: str, indented: bool) -> DataFrame:
    """The events of all files under a local folder, with ``source_file``."""
    tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return read_pieces(list_pieces(spark, [(folder, indented)]).repartition(tasks, "path", "start"))


def log_new_files(spark: SparkSession, folders: list[tuple[str, bool]], log: str, files_per_batch: int | None = None) -> None:
    """Add the files that the log does not name yet, oldest first; with ``files_per_batch``, so many to a file of the log."""
    mkdirs(spark, log)
    # Both sides may name millions of files, so neither is sent to all tasks.
    known = spark.read.schema(PIECE_DDL).parquet(log).hint("merge")
    new = list_pieces(spark, folders).join(known, ["path", "start"], "left_anti").persist()
    try:
        if not new.isEmpty():
            (new.orderBy("modified_at", "path", "start").coalesce(1).write.mode("append")
             .option("parquet.block.row.count.limit", LOG_ROWS).option("maxRecordsPerFile", files_per_batch or 0).parquet(log))
    finally:
        new.unpersist()


def stream_logged_files(spark: SparkSession, log: str, one_by_one: bool = False) -> DataFrame:
    """The events of newly logged files as a stream, with ``source_file``; start it under ``LOG_SETTINGS``."""
    reader = spark.readStream.schema(PIECE_DDL)
    if one_by_one:
        reader = reader.option("maxFilesPerTrigger", 1)
    return read_pieces(reader.parquet(log))
