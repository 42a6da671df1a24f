"""Token ids as length-delimited binary records, with an index for shuffled reads.

A record file holds one record per document::

    length of the ids in bytes   8 bytes, little-endian
    masked checksum of these 8   4 bytes
    ids                          2 or 4 bytes each, little-endian
    masked checksum of the ids   4 bytes

A checksum is a CRC-32, rotated right by 15 bits plus a constant, so that
checksums of data that itself holds checksums stay useful. Beside each record
file, an index file of the same name plus ``.index`` holds for each record
three 8-byte integers: ``doc_id``, the record's position, and its size. A reader can thus
fetch records in any order, or deal parts of a file to many tasks.

Tasks write under names of their own, and only files that the successful
attempt reports are part of the result, so a lost executor leaves at most
unused files.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.tokens import WordEncoder, cached, default_tokenizer, ship
from kiln.session import materialize, work_dir

END_ID = 2
# Text bytes per record file, and record bytes that one task reads.
FILE_BYTES = 32_000_000
READ_BYTES = 16_000_000

_MASK = 0xA282EAD8
_FRAME = 16  # bytes of a record besides its ids

FILES = "path string, first_doc long, records long, bytes long, tokens long, width int"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(ids: bytes) -> bytes:
    head = struct.pack("<Q", len(ids))
    return b"".join((head, struct.pack("<I", masked(head)), ids, struct.pack("<I", masked(ids))))


def unframe(data: memoryview, at: int = 0) -> memoryview:
    """The ids of the record at a position; raises ``ValueError`` if it is damaged."""
    head = bytes(data[at : at + 8])
    if len(head) < 8 or struct.unpack("<I", data[at + 8 : at + 12])[0] != masked(head):
        raise ValueError(f"damaged record length at byte {at}")
    end = at + 12 + struct.unpack("<Q", head)[0]
    ids = data[at + 12 : end]
    if len(data) < end + 4 or struct.unpack("<I", data[end : end + 4])[0] != masked(ids):
        raise ValueError(f"damaged record at byte {at}")
    return ids


def write_records(documents: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write every text's ids, followed by ``end_id``, in ascending ``doc_id`` order.

    ``folder`` is a path or URI that all executors reach. Returns a row for
    each file (``path``, ``first_doc``, ``records``, ``bytes``, ``tokens``,
    ``width`` of an id); the files in order of ``first_doc`` hold all
    documents in order. Null and empty texts give a record of ``end_id``
    alone; an empty table gives no files.
    """
    spark = documents.sparkSession
    name = ship(spark, tokenizer or default_tokenizer())
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    files = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES + 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = cached(WordEncoder, name)
        kind = np.uint16 if max(encoder.library.get_vocab_size(), end_id + 1) <= 65536 else np.uint32
        end = np.array([end_id], kind).tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.records"
        out, index, at, tokens = None, [], 0, 0
        for batch in batches:
            ids, offsets = encoder.encode(batch.column("text"))
            raw, width = memoryview(ids.astype(kind)).cast("B"), np.dtype(kind).itemsize
            out = out or store.open_output_stream(path)
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                record = frame(bytes(raw[width * a : width * b]) + end)
                out.write(record)
                index.append((doc_id, at, len(record)))
                at += len(record)
                tokens += b - a + 1
        if index:
            out.close()
            with store.open_output_stream(f"{path}.index") as stream:
                stream.write(np.array(index, "<i8").tobytes())
            yield pa.RecordBatch.from_pylist([{
                "path": path, "first_doc": index[0][0], "records": len(index), "bytes": at, "tokens": tokens,
                "width": np.dtype(kind).itemsize}], pa.schema([
                    ("path", pa.string()), ("first_doc", pa.int64()), ("records", pa.int64()), ("bytes", pa.int64()),
                    ("tokens", pa.int64()), ("width", pa.int32())]))

    return materialize(texts.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
                       .mapInArrow(write, FILES))


def read_records(files: DataFrame, folder: str) -> DataFrame:
    """Read written files back: ``path``, ``doc_id``, ``record`` (place in its file), ``ids`` (binary, 32-bit).

    Each task takes about ``READ_BYTES`` of one file, found through its index.
    """
    parts = files.withColumn("part", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor(F.col("bytes") / READ_BYTES))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{row['path']}.index") as stream:
                    index = np.frombuffer(stream.read(), "<i8").reshape(-1, 3)
                own = np.flatnonzero(index[:, 1] // READ_BYTES == row["part"])
                if not len(own):
                    continue
                start = int(index[own[0], 1])
                with store.open_input_file(row["path"]) as stream:
                    data = memoryview(stream.read_at(int(index[own[-1], 1:].sum()) - start, start))
                kind = {2: "<u2", 4: "<u4"}[row["width"]]
                ids = [np.frombuffer(unframe(data, int(at) - start), kind).astype("<u4").tobytes()
                       for at in index[own, 1]]
                yield pa.record_batch({"path": pa.array([row["path"]] * len(own)), "doc_id": index[own, 0].copy(),
                                       "record": own, "ids": pa.array(ids, pa.binary())})

    tasks = files.sparkSession.sparkContext.defaultParallelism
    return parts.select("path", "width", "part").repartition(tasks, "path", "part").mapInArrow(
        read, "path string, doc_id long, record long, ids binary")


def recorded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as records, read them back and report each one's place and checksum."""
    folder = work_dir(spark, "records")
    files = write_records(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder)
    records = materialize(read_records(files, folder).select(
        "path", "doc_id", "record", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")))
    # Ids before each file (a row for each file), then before each record within it.
    before = files.select("path", (F.sum("tokens").over(Window.orderBy("first_doc")) - F.col("tokens")).alias("before"))
    within = Window.partitionBy("path").orderBy("record")
    return records.join(before, "path").select(
        "doc_id", (F.col("before") + F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("start"),
        "n_tokens", "ids_crc32")
