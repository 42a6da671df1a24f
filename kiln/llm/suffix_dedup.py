"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a 400-byte string that also starts anywhere else, in
another document or the same one, is removed. All suffixes of a corpus would
take eight times its size, so the index samples them: each 400-byte window
names one anchor, the position of the smallest hash among its first 150, which
depends on nothing but the window's bytes. Equal windows therefore have equal
anchors, and it suffices to index the suffixes that start there.

The index is a logarithmic family. Each batch of documents gets an array of
its anchored suffixes in order of their fingerprints, which becomes a level.
Levels of about equal size are merged, and the merge-scan finds what they have
in common; a last one goes over the levels that are left. A suffix thus takes
part in few scans, however many batches follow its own. The family is split by
fingerprint, so each task keeps the levels of one share of all suffixes.

Consecutive windows with the same anchor form a run. A run found again whole
is settled by its hash. Where only the suffix was found again, which happens at
the ends of repeated passages, the run's windows are compared one by one.
Strings are compared by 64-bit hashes.

Passages of a number of words, however short these are, are found by the same
index over texts in which every word is replaced by a code of four bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.text_hashing import (
    mix, powers, running_hash, substring_hash, text_slices, word_hashes, word_places)
from kiln.session import broadcast_if_small, materialize

MATCH_BYTES = 400
# Bytes that stand for a word where passages are measured in words.
WORD_BYTES = 4
# Bytes hashed to choose anchors.
SEED_BYTES = 24
# Bytes of text for which one bucket of the index is kept.
BUCKET_BYTES = 16_000_000
# Documents whose lists of unsure runs are sent to every task; more are joined by shuffle.
SENT_DOCUMENTS = 100_000

RUN = np.dtype([("suffix", "u8"), ("whole", "u8"), ("doc_id", "i8"), ("first", "u4"), ("last", "u4"),
                ("repeated", "?"), ("met", "?")])
PACKED = ("suffix", "whole", "doc_id", "first", "last", "repeated")
PACKED_SCHEMA = "bucket long, " + ", ".join(f"{name} binary" for name in PACKED)
RUN_SCHEMA = "doc_id long, first long, last long, settled boolean"


def _reach(length: int) -> int:
    """How far behind a window's start its anchor may lie."""
    return max(1, length * 3 // 8 - 1)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest hash among each ``width`` neighbours, the leftmost of equal ones."""
    mask = np.uint64((1 << int(len(hashes)).bit_length()) - 1)
    low = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64)
    step = 1
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if width > step:
        low = np.minimum(low[: len(low) - (width - step)], low[width - step :])
    return (low & mask).astype(np.int64)


def anchored_runs(texts: pa.Array, doc_ids: np.ndarray, length: int) -> np.ndarray:
    """Every run of windows with one anchor in each text, as ``RUN`` records."""
    reach = _reach(length)
    seed = min(SEED_BYTES, length - reach)
    found = [np.zeros(0, RUN)]
    for row, data, offsets in text_slices(texts):
        if len(data) < length:
            continue
        sums = running_hash(data)
        seeds = mix((sums[seed:] - sums[:-seed]) * powers(len(sums))[1][: len(data) - seed + 1])
        anchor = _sliding_argmin(seeds, reach + 1)
        # Windows may not cross the end of a document.
        sizes = np.diff(offsets)
        change = np.zeros(len(data) + 2, np.int8)
        long_enough = sizes >= length
        change[offsets[:-1][long_enough]] += 1
        change[offsets[1:][long_enough] - length + 1] -= 1
        inside = np.cumsum(change, dtype=np.int8)[: len(anchor)].astype(bool)
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(anchor)) - 1
        first, last = first[inside[first]], last[inside[first]]
        anchor = anchor[first]
        doc = np.searchsorted(offsets, first, side="right") - 1
        runs = np.zeros(len(first), RUN)
        runs["suffix"] = substring_hash(sums, anchor, anchor + length - reach)
        runs["whole"] = mix(substring_hash(sums, first, last + length) + (anchor - first).astype(np.uint64))
        runs["doc_id"] = doc_ids[row + doc]
        runs["first"], runs["last"] = first - offsets[doc], last - offsets[doc]
        found.append(runs)
    return np.concatenate(found)


def _settle_within(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep one run of each that repeats within a batch; the others are settled at once."""
    order = np.argsort(runs["whole"], kind="stable")
    runs = runs[order]
    again = np.zeros(len(runs), bool)
    again[1:] = runs["whole"][1:] == runs["whole"][:-1]
    runs["repeated"][:-1] |= again[1:]
    return runs[~again], runs[again]


def _pack(runs: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, holding the columns of its runs as bytes."""
    order = np.argsort(bucket, kind="stable")
    runs, bucket = runs[order], bucket[order]
    cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(runs) else np.zeros(0, int)
    ends = np.append(cuts[1:], len(runs)) if len(cuts) else cuts
    columns = {name: pa.array([runs[name][a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())
               for name in PACKED}
    return pa.record_batch({"bucket": pa.array(bucket[cuts], pa.int64()), **columns})


def _unpack(row: dict) -> np.ndarray:
    columns = {name: np.frombuffer(row[name], RUN[name]) for name in PACKED}
    runs = np.zeros(len(columns["doc_id"]), RUN)
    for name, values in columns.items():
        runs[name] = values
    return runs


def _packed(runs: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    kept, settled = _settle_within(runs)
    yield _pack(kept, (kept["suffix"] % np.uint64(buckets)).astype(np.int64))
    # Settled runs are dealt by document, under negative numbers, and pass through.
    yield _pack(settled, -1 - (mix(settled["doc_id"].view(np.uint64)) % np.uint64(buckets)).astype(np.int64))


def _in_order(runs: np.ndarray) -> np.ndarray:
    return runs[np.lexsort((runs["whole"], runs["suffix"]))]


def _merge_scan(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Both arrays as one in order, with the runs marked that now stand beside an equal one."""
    runs = _in_order(np.concatenate((one, other)))
    same = (runs["whole"][1:] == runs["whole"][:-1]) & (runs["suffix"][1:] == runs["suffix"][:-1])
    runs["repeated"][1:] |= same
    runs["repeated"][:-1] |= same
    return runs


class SuffixLevels:
    """Sorted suffix arrays of geometric sizes; every two of them are compared when they are merged."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> None:
        """Make a batch a level, then merge levels of about equal size."""
        if len(batch):
            self.levels.append(_in_order(batch))
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self._merge_last()

    def _merge_last(self) -> None:
        self.levels.append(_merge_scan(self.levels.pop(), self.levels.pop()))

    def merged(self) -> np.ndarray:
        while len(self.levels) > 1:
            self._merge_last()
        return self.levels[0] if self.levels else np.zeros(0, RUN)


def _scan_bucket(table: pa.Table) -> pa.Table:
    """Runs found again (settled), and one of each run whose suffix alone was found again."""
    if table.column("bucket")[0].as_py() < 0:
        settled, unsure = np.concatenate([_unpack(row) for row in table.to_pylist()]), np.zeros(0, RUN)
    else:
        family = SuffixLevels()
        for row in table.to_pylist():
            family.add(_unpack(row))
        runs = family.merged()
        settled = runs[runs["repeated"]]
        distinct = runs[np.concatenate(([True], runs["whole"][1:] != runs["whole"][:-1]))]
        same = distinct["suffix"][1:] == distinct["suffix"][:-1]
        distinct["met"][1:] |= same
        distinct["met"][:-1] |= same
        unsure = distinct[distinct["met"]]
    runs = np.concatenate((settled, unsure))
    return pa.table({"doc_id": runs["doc_id"], "first": runs["first"].astype(np.int64),
                     "last": runs["last"].astype(np.int64), "settled": np.arange(len(runs)) < len(settled)})


def _windows(length: int, buckets: int):
    """Each window of the given runs as a run of its own."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, runs = batch.column("doc_id").to_numpy(), batch.column("runs")
            found = [np.zeros(0, RUN)]
            for row, data, offsets in text_slices(batch.column("text")):
                sums = running_hash(data)
                for k in range(len(offsets) - 1):
                    pairs = runs[row + k].values
                    first, last = (pairs.field(i).to_numpy() for i in (0, 1))
                    sizes = last - first + 1
                    starts = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    one = np.zeros(len(starts), RUN)
                    one["whole"] = substring_hash(sums, offsets[k] + starts, offsets[k] + starts + length)
                    one["doc_id"], one["first"], one["last"] = doc_ids[row + k], starts, starts
                    found.append(one)
            runs = np.concatenate(found)
            runs["suffix"] = runs["whole"]
            yield from _packed(runs, buckets)
    return windows


def _whole_characters(text: memoryview, start: int, end: int) -> tuple[int, int]:
    """The part of a span that holds whole UTF-8 characters only."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with ``WORD_BYTES`` of hash in place of every word, and nothing between them."""
    for batch in batches:
        codes = []
        for _, data, offsets in text_slices(batch.column("text")):
            words, bounds = word_hashes(data, offsets)
            words = words.astype(f"u{WORD_BYTES}")
            codes += [words[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(codes, pa.binary())})


def _passages_in_bytes(text: memoryview, first: np.ndarray, last: np.ndarray, words: int):
    """Where the passages of a run over word codes start and end in the text."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_places(data, np.array([0, len(data)]))
    # Only windows that start with a word count.
    first, last = -(-first // WORD_BYTES), last // WORD_BYTES
    whole = first <= last
    return starts[first[whole]], ends[last[whole] + words - 1]


def _cutter(length: int, whole_characters: bool, words: int | None):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join overlapping matches to spans and leave their bytes out."""
        for batch in batches:
            spans, kept = [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                view, at, parts = memoryview(text.as_buffer() if text.is_valid else b""), 0, []
                found = []
                if runs.is_valid:
                    first, last = (runs.values.field(i).to_numpy() for i in (0, 1))
                    in_words = runs.values.field(2).to_numpy(zero_copy_only=False)
                    end = last + length
                    if in_words.any():
                        passages = _passages_in_bytes(view, first[in_words], last[in_words], words)
                        first, end = (np.concatenate((x[~in_words], y)) for x, y in zip((first, end), passages))
                    order = np.argsort(first, kind="stable")
                    first, end = first[order], np.maximum.accumulate(end[order])
                    new = np.flatnonzero(first > np.concatenate(([-1], end))[:-1])
                    last_of = np.append(new[1:], len(end))[: len(new)] - 1
                    found = list(zip(first[new].tolist(), end[last_of].tolist()))
                if whole_characters:
                    found = [_whole_characters(view, a, b) for a, b in found]
                for a, b in found:
                    parts.append(view[at:a])
                    at = b
                kept.append(b"".join([*parts, view[at:]]))
                spans.append([{"start": a, "end": b} for a, b in found])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.large_binary()).cast(pa.binary())})
    return cut


def repeated_runs(documents: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """Starts of repeated strings: ``doc_id``, ``first``, ``last`` (the string at each start between them repeats)."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + spark.sparkContext.defaultParallelism

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _packed(anchored_runs(batch.column("text"), batch.column("doc_id").to_numpy(), length), buckets)

    scanned = materialize(texts.mapInArrow(index, PACKED_SCHEMA).groupBy("bucket")
                          .applyInArrow(_scan_bucket, RUN_SCHEMA))
    unsure = broadcast_if_small(scanned.where("not settled").groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("runs")), SENT_DOCUMENTS)
    windows = (texts.join(unsure, "doc_id").select("doc_id", "text", "runs")
               .mapInArrow(_windows(length, buckets), PACKED_SCHEMA).groupBy("bucket")
               .applyInArrow(_scan_bucket, RUN_SCHEMA))
    return scanned.where("settled").unionByName(windows.where("settled")).select("doc_id", "first", "last")


def remove_repeated(documents: DataFrame, length: int = MATCH_BYTES, whole_characters: bool = False,
                    words: int | None = None) -> DataFrame:
    """What is left of each text: ``doc_id``, ``spans`` (removed bytes, end exclusive), ``kept`` (bytes).

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored. Strings are judged on the input, so all copies of a repeated
    string go, the first one included. Null and empty texts, and texts shorter
    than ``length``, are kept as they are (null as empty). Cuts may fall inside
    a character, so ``kept`` is binary; with ``whole_characters``, characters
    that are only partly covered stay, and ``kept`` is valid UTF-8. With
    ``words``, passages of that many words that occur again go as well, even if
    shorter than ``length``; case and white space between words do not matter.
    An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = repeated_runs(documents, length).withColumn("in_words", F.lit(False))
    if words:
        codes = texts.mapInArrow(_word_codes, "doc_id long, text binary")
        runs = runs.unionByName(repeated_runs(codes, words * WORD_BYTES).withColumn("in_words", F.lit(True)))
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "in_words")).alias("runs"))
    return texts.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _cutter(length, whole_characters, words), "doc_id long, spans array<struct<start: long, end: long>>, kept binary")


def repeated_text_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much repeats elsewhere, and what is left: its digest, and as text.

    In ``text``, a character that a cut went through shows as U+FFFD.
    """
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (remove_repeated(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                    F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                    F.make_valid_utf8(F.col("kept").cast("string")).alias("text")))
