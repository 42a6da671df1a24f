"""Shards that all show the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's
fractional rank says how far through its source it stands, so sorting all rows
by it interleaves the sources in proportion, and every stretch of the order
has the mixture of the whole. The order is then cut into shards whose row
counts differ by at most one.

Neither a source nor the order as a whole is ever sorted in one task: both
rankings cut their range into blocks of about ``BLOCK_ROWS`` rows, rank within
each block, and add the rows of the blocks before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import materialize

SHARDS = 24
SEED = 17
BLOCK_ROWS = 100_000


def _ranked(rows: DataFrame, by: list[str], ties: list[str], blocks: int) -> DataFrame:
    """Adds ``rank``, from 0 within each ``by`` group, in order of ``at`` (0 to 1), then ``ties``."""
    cut = rows.withColumn("block", F.floor(F.col("at") * blocks))
    counts = cut.groupBy(*by, "block").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*by).orderBy("block"))
    before = counts.select(*by, "block", (upto - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy(*by, "block").orderBy("at", *ties))
    return (cut.withColumn("within", within).join(before, [*by, "block"])
            .withColumn("rank", F.col("before") + F.col("within") - 1).drop("block", "before", "within"))


def assign_shards(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Every row with its ``shard`` and, from 0 without gaps, its ``slot`` in there.

    ``documents`` has ``doc_id`` and ``source``; its other columns come along
    through three shuffles, so leave large ones out and join them afterwards.
    Columns named ``shard`` and ``slot`` are replaced. Rows without a source
    form a source of their own, repeated rows are placed one by one, texts play
    no part, and an empty table gives an empty result.
    """
    total = documents.count()
    blocks = total // BLOCK_ROWS + 1
    kept = documents.drop("shard", "slot")
    # Uniform in 0 to 1. Rows with the same doc_id follow each other by content, so that retries agree.
    mixed = F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))
    rows = kept.select(F.struct("*").alias("row"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("group"),
                       F.col("source").isNull().alias("none"), mixed.alias("at"),
                       F.xxhash64("doc_id", *kept.columns).alias("tie"))
    ranked = materialize(_ranked(rows, ["group", "none"], ["tie"], blocks))
    sizes = ranked.groupBy("group", "none").agg(F.count(F.lit(1)).alias("size"))
    fraction = (F.col("rank") + 0.5) / F.col("size")
    spread = ranked.join(sizes, ["group", "none"]).select("row", "tie", "group", fraction.alias("at"))
    # A constant group, since this ranking is over all rows.
    placed = _ranked(spread.withColumn("all", F.lit(0)), ["all"], ["group", "tie"], blocks)
    # In whole numbers: shard s starts at the first rank of at least s * total / shards.
    shard = F.expr(f"rank * {shards}L div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}L")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("rank") - first).select(
        *(F.col("row").getField(c).alias(c) for c in kept.columns), F.col("shard").cast("int").alias("shard"), "slot")


def write_shards(sharded: DataFrame, folder: str, files: int) -> None:
    """Write rows with ``shard`` and ``slot`` as Parquet: a folder for each shard, about ``files`` files in all.

    A shard's files, in order of their names, hold its rows in order of their slots.
    """
    (sharded.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into shards with equal row counts and the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
