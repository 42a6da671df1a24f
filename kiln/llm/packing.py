"""Sum-of-squares packing of tokenized documents into fixed-length sequences.

Documents are cut only where they are longer than a sequence. Each piece then
goes where the sum of squares of the counts of open sequences per remaining
gap becomes smallest, which keeps gaps of all sizes in stock, so later pieces
find one that fits exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.tokens import WordEncoder, cached, default_tokenizer, in_parts, ship
from kiln.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces packed together in one task.
BLOCK_PIECES = 200_000
ROW = "_row"


def cut_pieces(documents: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS,
               end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenized pieces: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    Each document's ids end with ``end_id``, so a null or empty text still
    gives one piece. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    name = ship(documents.sparkSession, tokenizer or default_tokenizer())
    end = np.array([end_id], np.uint32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = cached(WordEncoder, name)
        for batch in in_parts(batches):
            ids, offsets = encoder.encode(batch.column("text"))
            raw, rows = memoryview(ids).cast("B"), []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                for piece, start in enumerate(range(0, b - a + 1, capacity)):
                    stop = min(start + capacity, b - a + 1)
                    own = raw[4 * (a + start) : 4 * (a + min(stop, b - a))]
                    tail = end if stop > b - a else b""
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(tail, zlib.crc32(own)),
                                 bytes(own) + tail if with_ids else None))
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    pieces = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    return pieces if with_ids else pieces.drop("ids")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, placed longest first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    stock = np.zeros(capacity + 1, np.int64)  # open sequences by remaining gap
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Half the change of the sum of squares if the piece goes into each gap
        # from ``size`` up. A filled sequence leaves the stock.
        change = stock[: capacity + 1 - size] - stock[size:] + 1
        change[0] = -stock[size]
        change[stock[size:] == 0] = np.iinfo(np.int64).max
        gap = size + int(change.argmin())
        if stock[gap] == 0:
            gap = capacity
            number, opened = opened, opened + 1
        else:
            number = waiting[gap].pop()
            stock[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            stock[gap - size] += 1
            waiting[gap - size].append(number)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Needs ``doc_id``, ``piece`` and ``length``. Pieces are dealt by hash into
    blocks of about ``BLOCK_PIECES``, each packed in one task; a block leaves
    at most a few sequences partly filled. Every piece is placed, equal ones
    included, and each sequence is filled from 0 without holes. Binary columns,
    such as the ids, stay out of the blocks and are joined to the places found.
    """
    pieces = materialize(pieces)
    blocks = pieces.count() // BLOCK_PIECES + 1
    wide = [f.name for f in pieces.schema if isinstance(f.dataType, T.BinaryType)]
    if wide:
        # The rows are computed already, so their numbers are the same in every pass.
        numbered = pieces.withColumn(ROW, F.monotonically_increasing_id())
        places = _place(numbered.select(ROW, "doc_id", "piece", "length"), blocks, capacity)
        return numbered.join(places.select(ROW, "sequence_id", "offset"), ROW).drop(ROW)
    return _place(pieces, blocks, capacity)


def _place(pieces: DataFrame, blocks: int, capacity: int) -> DataFrame:
    def place(table: pa.Table) -> pa.Table:
        sequence, offset = sum_of_squares(table.column("length").to_numpy(), capacity)
        first = table.column("block")[0].as_py() << 32
        return table.drop_columns(["block"]).append_column("sequence_id", pa.array(first + sequence)).append_column(
            "offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
            .groupBy("block").applyInArrow(place, f"{schema}, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences."""
    return pack(cut_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet")))
