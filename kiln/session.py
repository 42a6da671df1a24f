"""Session settings, shared work folders and size-checked broadcasts.

Jobs that cut lineage or keep streaming state need a folder every executor
can reach. That folder is the cluster's ``spark.checkpoint.dir``; it is read
from the session and never replaced by a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a derived lookup table (one row per ingest run, per
# minute and so on) that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


LISTING_TASKS_PER_CORE = 4


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings to what starts inside, and give the session its own back afterwards.

    A streaming query keeps the settings it was started with.
    """
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "kiln", **conf: str) -> SparkSession:
    """A session with the settings the pipeline assumes (UTC, AQE, RocksDB state).

    Listing a landing folder of many small files runs as a Spark job whose
    task count defaults to 10,000 whatever the cluster size; it is set to a
    few tasks per core instead, unless ``conf`` names it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if key not in conf:
        spark.conf.set(key, str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session (``spark.checkpoint.dir``). Only a ``local[...]``
    session, whose executors share the driver's disk, falls back to a fresh
    temporary folder when none is set; on a cluster a missing setting is an
    error, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d and sc.master.startswith("local"):
            d = tempfile.mkdtemp(prefix="kiln-")
        if not d:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir()
    return d


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/kiln/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialise a derived lookup table and broadcast it only when its row count is within bound.

    Beyond the bound the table is returned as is and Spark joins it by
    shuffle, so a larger-than-expected lookup degrades to a slower plan
    instead of an out-of-memory broadcast.
    """
    small = materialize(df)
    return F.broadcast(small) if small.count() <= max_rows else small
