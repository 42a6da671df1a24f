"""Similarity join on word shingles: which documents are near copies of each other.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is 0.75 or more. The join is a grouped prefix join:

1. All shingles get one global order, rare ones first. Two sets that similar
   must share a shingle within their first quarter (the prefix), so only
   prefixes are indexed.
2. Documents with the same prefix and set size form one group, which is
   indexed once; a thousand copies cost as much as one.
3. Groups that share a prefix shingle and have compatible sizes are candidates.
   They are expanded to their distinct sets, and these are compared in full.

Groups of many near copies are never expanded into all their pairs: a few
rounds compare each set only with a few leaders, and afterwards every candidate
pair whose two sides are not yet connected is compared. Components are
therefore exact. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.graph import connected_components
from kiln.llm.text_hashing import mix, shingle_sets, small_batches
from kiln.session import broadcast_if_small, materialize

SHINGLE_WORDS = 5
# Similarity of 3/4, kept as integers so that comparisons are exact.
SHARED, OF = 3, 4
# Shingles are counted in a table of so many cells, which every task gets. Several
# share a cell, so rare ones are told apart by hash only: any order that all
# documents agree on gives the same links, a better one fewer candidates.
COUNT_BITS = 21
CHUNKS = 64
# Index entries in one bucket.
BUCKET_ENTRIES = 1_000_000
LEADER_ROUNDS = 3
LEADERS = 8


def _prefix_length(n: int) -> int:
    return n - -(-SHARED * n // OF) + 1 if n else 0


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of documents per cell of the count table, in chunks of the table."""
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        found = [np.zeros(0, np.uint64), *shingle_sets(batch.column("text"), SHINGLE_WORDS)]
        counts += np.bincount(_cell(np.concatenate(found)), minlength=len(counts))
    chunks = np.minimum(counts, 2**32 - 1).astype(np.uint32).reshape(CHUNKS, -1)
    yield pa.record_batch({"chunk": np.arange(CHUNKS), "counts": pa.array([c.tobytes() for c in chunks], pa.binary())})


def _rank_cells(table: pa.Table) -> pa.Table:
    """How common each cell's shingles are over all tasks, as one byte: exact up to 10 documents, then in steps of 9%."""
    total = sum(np.frombuffer(c.as_buffer(), np.uint32).astype(np.int64) for c in table.column("counts"))
    ranks = np.minimum(np.where(total > 10, 8 * np.log2(np.maximum(total, 1)) - 16, total), 255).astype(np.uint8)
    return pa.table({"chunk": table.column("chunk")[:1], "ranks": pa.array([ranks.tobytes()], pa.binary())})


class _Order:
    """The global shingle order: by how common the shingle's cell is, then by hash."""

    def __init__(self, chunks: pa.Table):
        parts = chunks.sort_by("chunk").column("ranks").to_pylist()
        self.ranks = np.frombuffer(b"".join(parts), np.uint8) if parts else np.zeros(1 << COUNT_BITS, np.uint8)

    def prefix(self, shingles: np.ndarray) -> np.ndarray:
        return shingles[np.lexsort((shingles, self.ranks[_cell(shingles)]))][: _prefix_length(len(shingles))]


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _group(prefix: np.ndarray, n: int) -> np.uint64:
    """Name of the group of documents with this prefix and set size."""
    return np.frombuffer(hashlib.blake2b(prefix.tobytes() + b"%d" % n, digest_size=8).digest(), np.uint64)[0]


def _profiler(order):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, groups = [], [], []
            for shingles in shingle_sets(batch.column("text"), SHINGLE_WORDS):
                sizes.append(len(shingles))
                digests.append(_digest(shingles))
                groups.append(_group(order.value.prefix(shingles), len(shingles)))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array(digests, pa.binary()),
                "group_key": np.array(groups, np.uint64).view(np.int64)})
    return profile


def _indexer(order, buckets: int):
    """Prefix shingles of each group as packed arrays, one row for each bucket of shingles.

    A group met before in the same task is left out, so copies shrink before the shuffle.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            shingles, groups = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for found in shingle_sets(batch.column("text"), SHINGLE_WORDS):
                prefix = order.value.prefix(found)
                group = _group(prefix, len(found))
                if len(prefix) and group not in seen:
                    seen.add(group)
                    shingles.append(prefix)
                    groups.append(np.full(len(prefix), group))
            shingle, group = np.concatenate(shingles), np.concatenate(groups)
            bucket = (mix(shingle) % np.uint64(buckets)).astype(np.int64)
            order_by = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order_by], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(cuts))
            parts = [order_by[cuts[b] : cuts[b + 1]] for b in full]
            yield pa.record_batch({
                "bucket": pa.array(full, pa.int64()),
                "shingles": pa.array([shingle[p].tobytes() for p in parts], pa.binary()),
                "groups": pa.array([group[p].tobytes() for p in parts], pa.binary())})
    return index


def _shared_shingles(table: pa.Table) -> pa.Table:
    """The postings of a bucket whose shingle occurs in the prefixes of two or more groups."""
    shingles, groups = (
        np.frombuffer(b"".join(table.column(name).to_pylist()), np.uint64) for name in ("shingles", "groups"))
    order = np.lexsort((groups, shingles))
    shingles, groups = shingles[order], groups[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (groups[1:] != groups[:-1])
    shingles, groups = shingles[new], groups[new]
    same = shingles[1:] == shingles[:-1]
    keep = np.zeros(len(shingles), bool)
    keep[1:] |= same
    keep[:-1] |= same
    return pa.table({"shingle": shingles[keep].view(np.int64), "group_key": groups[keep].view(np.int64)})


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles, and an outline: how many of them start with each byte (255 at most)."""
    for batch in batches:
        sets = list(shingle_sets(batch.column("text"), SHINGLE_WORDS))
        outlines = [np.minimum(np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=256), 255)
                    .astype(np.uint8).tobytes() for s in sets]
        yield pa.record_batch({"node": batch.column("doc_id"), "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
                               "outline": pa.array(outlines, pa.binary())})


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose outlines alone differ in more shingles than similar sets can."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16)
                for name in ("x", "y"))
        differ = np.abs(x - y).sum(axis=1)
        size = batch.column("size").to_numpy()
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(
            pa.array((SHARED + OF) * differ <= (OF - SHARED) * size))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the full sets of each pair."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = np.sort(np.concatenate((x, y)), kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(OF * shared >= SHARED * (len(x) + len(y) - shared))
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(keep, pa.bool_()))


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough. Only the texts of the pairs are hashed again."""
    pairs = materialize(pairs)
    if pairs.isEmpty():
        return pairs
    nodes = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    sets = materialize(texts.join(nodes, texts.doc_id == nodes.node, "left_semi")
                       .mapInArrow(_full_sets, "node long, shingles binary, outline binary"))

    def joined(pairs: DataFrame, column: str) -> DataFrame:
        own = sets.select("node", F.col(column).alias("value"), (F.length("shingles") / 8).cast("long").alias("n"))
        return pairs.join(own.toDF("a", "x", "x_size"), "a").join(own.toDF("b", "y", "y_size"), "b").select(
            "a", "b", "x", "y", (F.col("x_size") + F.col("y_size")).alias("size"))

    close = joined(pairs, "outline").mapInArrow(_plausible, "a long, b long")
    return materialize(joined(close, "shingles").mapInArrow(_similar, "a long, b long"))


def near_copies(documents: DataFrame) -> DataFrame:
    """Near-copy component of every document: ``doc_id``, ``n_shingles``, ``component_id``.

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored. ``component_id`` is the smallest ``doc_id`` reachable by links,
    the document itself included. Texts shorter than five words count as one
    shingle; null and empty texts have no shingles and link with nothing. An
    empty table gives an empty result.
    """
    with small_batches(documents.sparkSession):
        return _near_copies(documents)


def _near_copies(documents: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = (texts.select("text").mapInArrow(_count_shingles, "chunk long, counts binary")
               .groupBy("chunk").applyInArrow(_rank_cells, "chunk long, ranks binary"))
    order = spark.sparkContext.broadcast(_Order(counted.toArrow()))

    profiles = materialize(texts.mapInArrow(
        _profiler(order), "doc_id long, n_shingles long, set_key binary, group_key long"))
    # One node for each distinct set, named by its smallest document.
    nodes = materialize(profiles.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("group_key").alias("group_key")))

    entries = nodes.agg(F.sum(F.col("n") / OF + 1)).first()[0] or 0
    buckets = int(entries // BUCKET_ENTRIES) + spark.sparkContext.defaultParallelism
    postings = (texts.mapInArrow(_indexer(order, buckets), "bucket long, shingles binary, groups binary")
                .groupBy("bucket").applyInArrow(_shared_shingles, "shingle long, group_key long"))
    # Members of one group share their whole prefix; the group's name stands for it.
    crowded = nodes.groupBy("group_key").agg(F.count("*").alias("members"), F.first("n").alias("weight")).where(
        "members > 1").select(F.col("group_key").alias("shingle"), "group_key", "weight")
    postings = materialize(postings.withColumn("weight", F.lit(1).cast("long")).unionByName(crowded)
                           .join(nodes, "group_key").select("shingle", "weight", "node", "n"))

    labels = None
    for turn in range(LEADER_ROUNDS):
        links = _linked(_with_leaders(_labelled(postings, labels), turn), texts)
        if links.isEmpty():
            break
        labels = _merged(labels, links)
    links = _linked(_unconnected(_labelled(postings, labels)), texts)
    if not links.isEmpty():
        labels = _merged(labels, links)

    classes = _labelled(nodes, labels).select("set_key", F.col("component").alias("component_id"))
    return profiles.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _merged(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components after more links; the ones so far enter as a link from each node to its component."""
    return connected_components(links if labels is None else links.unionByName(labels.toDF("a", "b")))


def _labelled(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add each node's component so far, which is the node itself while nothing links to it."""
    if labels is None:
        return rows.withColumn("component", F.col("node"))
    return rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))


_COMPATIBLE = f"{OF} * least(n, leader.n) >= {SHARED} * greatest(n, leader.n)"
# Two sets share at most what their prefixes share and the larger remainder
# behind a prefix. Most pairs that merely quote the same passage end here.
_ENOUGH_SHARED = (f"{SHARED + OF} * (shared + ceil({SHARED} / {OF} * greatest(a_size, b_size)) - 1)"
                  f" >= {SHARED} * (a_size + b_size)")


def _counted(pairs: DataFrame) -> DataFrame:
    """Candidate pairs that share enough of their prefixes: ``a``, ``b``."""
    return pairs.groupBy(F.col("node").alias("a"), F.col("leader.node").alias("b")).agg(
        F.sum("weight").alias("shared"), F.first("n").alias("a_size"), F.first("leader.n").alias("b_size")).where(
            _ENOUGH_SHARED).select("a", "b")


def _with_leaders(postings: DataFrame, turn: int) -> DataFrame:
    """Pair each node with up to ``LEADERS`` nodes of other components that it shares shingles with.

    The leaders are chosen by hash, so nodes with many shingles in common meet the same ones.
    """
    leaders = postings.groupBy("shingle").agg(
        F.array(*(F.min(F.struct(F.xxhash64("node", F.lit(turn * LEADERS + k)).alias("h"), "node", "n", "component"))
                  for k in range(LEADERS))).alias("leaders"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    pairs = (postings.join(leaders, "shingle")
             .withColumn("leader", F.explode(F.array_distinct("leaders"))).drop("leaders")
             .where(f"component <> leader.component and {_COMPATIBLE}"))
    return _counted(pairs)


def _unconnected(postings: DataFrame) -> DataFrame:
    """All candidate pairs whose sides are in different components.

    Nodes of one component and size are filtered as a group, by the shingles
    that any of them has, and expanded to their members afterwards.
    """
    mixed = (postings.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("shingle"))
    left = postings.join(mixed, "shingle").groupBy("shingle", "component", "n").agg(F.max("weight").alias("weight"))
    left = left.withColumn("node", F.struct("component", "n"))
    right = left.select("shingle", F.struct("node", "n", "component").alias("leader"))
    groups = _counted(left.join(right, "shingle").where(f"component < leader.component and {_COMPATIBLE}"))
    members = postings.select("node", F.struct("component", "n").alias("group")).distinct()
    return (groups.join(members.toDF("one", "a"), "a").join(members.toDF("other", "b"), "b")
            .select(F.col("one").alias("a"), F.col("other").alias("b")))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy component of every document in the ``documents`` table."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
