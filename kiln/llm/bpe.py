"""BPE encoding with forced boundaries, and decoding.

A pair of neighbouring bytes that stands inside no vocabulary token can never
be merged across. Every such pair is a certain cut: the fragments between cuts
are encoded independently, each distinct one once, and their ids concatenated.
The result equals merging the whole piece.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiln.llm.text_hashing import text_slices
from kiln.llm.tokens import REMEMBERED, WordEncoder, cached, default_tokenizer, ship

END = "</w>"


class ForcedBoundaryBpe:
    """The merge rules of a tokenizer file, applied between forced boundaries."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.vocabulary = model["vocab"]
        ids = self.vocabulary
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        bare = {token.removesuffix(END) for token in ids}
        self.joined = {token[i : i + 2] for token in bare for i in range(len(token) - 1)}
        self.fragments: dict[tuple[str, bool], list[int]] = {}

    def split(self, piece: str) -> list[str]:
        """The fragments between forced boundaries."""
        cuts = [i + 1 for i in range(len(piece) - 1) if piece[i : i + 2] not in self.joined]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]

    def _merge(self, fragment: str, last: bool) -> list[int]:
        ids = [self.vocabulary[c] for c in fragment]
        if last:
            ids[-1] = self.vocabulary[fragment[-1] + END]
        while len(ids) > 1:
            found = [(*self.merges[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
            if not found:
                break
            rank, merged, _ = min(found)
            at = {i for r, _, i in found if r == rank}
            out, i = [], 0
            while i < len(ids):
                out.append(merged if i in at else ids[i])
                i += 2 if i in at else 1
            ids = out
        return ids

    def __call__(self, piece: str) -> list[int]:
        if len(self.fragments) > REMEMBERED:
            self.fragments.clear()
        ids: list[int] = []
        parts = self.split(piece)
        for k, part in enumerate(parts):
            key = (part, k == len(parts) - 1)
            if key not in self.fragments:
                self.fragments[key] = self._merge(*key)
            ids += self.fragments[key]
        return ids


def forced_boundary_encoder(path: str) -> WordEncoder:
    return WordEncoder(path, ForcedBoundaryBpe(path))


class Decoder:
    """Token strings joined by blanks, as the library does for files without a decoder."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec.get("decoder"):
            raise ValueError(f"{path} names a decoder of its own")
        tokens = {i: token for token, i in spec["model"]["vocab"].items()}
        tokens |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        self.tokens = pa.array([tokens.get(i, "") + " " * (i in tokens) for i in range(max(tokens) + 1)],
                               pa.large_string())

    def decode(self, ids: pa.ListArray) -> list[str]:
        taken = self.tokens.take(ids.flatten())
        text = memoryview(taken.buffers()[2] or b"")
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        ends = np.frombuffer(taken.buffers()[1], np.int64)[np.concatenate(([0], np.cumsum(lengths)))]
        return [str(text[a : max(a, b - 1)], "utf-8") for a, b in zip(ends[:-1], ends[1:])]


def encode_texts(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` (array of int).

    Ids equal those of the tokenizers library without special tokens added;
    special tokens written in a text count as such. Null and empty texts have
    no ids. Other columns are ignored; an empty table gives an empty result.
    """
    name = ship(documents.sparkSession, tokenizer or default_tokenizer())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = cached(forced_boundary_encoder, name)
        for batch in batches:
            ids, offsets = encoder.encode(batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(
                pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32)))})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Adds ``text``, the decoded ``ids``, special tokens included; no ids give an empty text."""
    name = ship(encoded.sparkSession, tokenizer or default_tokenizer())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = cached(Decoder, name)
        for batch in batches:
            yield pa.record_batch({**{c: batch.column(c) for c in ("doc_id", "ids")},
                                   "text": pa.array(decoder.decode(batch.column("ids")), pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def digest_round_trip(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every whole text, keeping only digests: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    Digests are of the ids in decimal, joined by blanks, and of the decoded text
    in UTF-8. Texts pass through in slices, so a task holds the ids of one slice,
    or of one document if that is longer. Null and empty texts have no ids.
    """
    name = ship(documents.sparkSession, tokenizer or default_tokenizer())

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = cached(forced_boundary_encoder, name), cached(Decoder, name)
        numbers = cached(_numbers, name)
        for batch in batches:
            texts, doc_ids = batch.column("text"), batch.column("doc_id")
            for row, _, starts in text_slices(texts):
                n = len(starts) - 1
                ids, offsets = encoder.encode(texts[row : row + n])
                decoded = decoder.decode(pa.ListArray.from_arrays(
                    pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32))))
                taken = numbers.take(pa.array(ids.astype(np.int64)))
                written = memoryview(taken.buffers()[2] or b"")
                ends = np.frombuffer(taken.buffers()[1], np.int64)[offsets] if len(ids) else np.zeros(n + 1, np.int64)
                yield pa.record_batch({
                    "doc_id": doc_ids[row : row + n], "n_tokens": pa.array(np.diff(offsets), pa.int64()),
                    "ids_sha256": [sha256(written[a : max(a, b - 1)]).hexdigest() for a, b in zip(ends[:-1], ends[1:])],
                    "decoded_sha256": [sha256(text.encode()).hexdigest() for text in decoded]})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _numbers(path: str) -> pa.Array:
    """Every id of a tokenizer in decimal, with a blank behind it."""
    ids = Tokenizer.from_file(path).get_vocab().values()
    return pa.array([f"{i} ".encode() for i in range(max(ids) + 1)], pa.large_binary())


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of its ids and of their decoded text."""
    return digest_round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet"))
