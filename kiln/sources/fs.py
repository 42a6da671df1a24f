"""Small file-system helpers over Hadoop's FileSystem, so they work on any store Spark reads."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents; a no-op when it exists."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether any file that Spark would read lies under ``path``; the listing stops at the first."""
    fs, p = _fs_path(spark, path)
    files = fs.listFiles(p, True)
    while files.hasNext():
        if not files.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def file_count(spark: SparkSession, path: str) -> int:
    """Files under ``path`` at any depth, empty ones included, folders not counted.

    A metadata call (one request to the NameNode on HDFS); no file is opened.
    For local folders that call would hold an entry for every file at once, so
    they are walked instead, which takes the same memory for any number of files.
    """
    folder = local_folder(spark, path)
    if folder is not None:
        return _local_files(folder)
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getFileCount())


def local_folder(spark: SparkSession, path: str) -> str | None:
    """The plain path of an existing folder on a local or mounted disk; None for anything else."""
    fs, p = _fs_path(spark, path)
    if fs.getScheme() == "file" and fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return fs.makeQualified(p).toUri().getPath()
    return None


def _local_files(folder: str) -> int:
    """Files under a local folder, without checksum files and dangling links, which Hadoop does not list either."""
    files, folders = 0, [folder]
    while folders:
        with os.scandir(folders.pop()) as entries:
            for entry in entries:
                if entry.is_dir():
                    folders.append(entry.path)
                elif not (entry.name.startswith(".") and entry.name.endswith(".crc")):
                    files += not entry.is_symlink() or os.path.exists(entry.path)
    return files
