"""How the tokens of two tokenizers line up, over a whole corpus.

Tokenizer A (byte-level BPE) and B (piece BPE with byte fallback) cut the same
bytes differently. Where both end a token, a text falls into groups; an A and a
B token that share bytes are linked. How many documents link a pair of ids tells
which B id stands for an A id, for example when embeddings are carried over.

Most groups hold one token of each with the same bytes. Such pairs are known
beforehand from the vocabularies, so documents count them in one vector as long
as A's vocabulary. Only the other pairs are counted by a shuffle.

Neither tokenizer joins characters across the end of a word, so texts are cut
there, and each distinct word is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kiln.llm.text_hashing import text_slices
from kiln.llm.tokens import byte_symbols, ship, shipped
from kiln.session import materialize

# Distinct words that a task remembers; beyond it the memory starts anew.
REMEMBERED = 400_000
# Pairs that a task counts before it hands them on.
COUNTED = 1_000_000
# A pair is common if it makes up more than one in so many of all counts, so no more pairs than this are common.
COMMON_PAIRS = 100_000

BLANK = "▁"
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 32]] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
# First bytes of two-byte letters (none of these characters is white space).
_TWO = np.zeros(256, bool)
_TWO[0xC3:0xE0] = True


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut: at their starts, and where white space surely follows something else."""
    start = np.zeros(len(data) + 1, bool)
    after = _VISIBLE[data[:-1]]
    after[1:] |= _TWO[data[:-2]]
    start[1:-1] = _WHITE[data[1:]] & after
    start[offsets] = True
    return np.flatnonzero(start)


def _row(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists end to end, and where each starts."""
    starts = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
    return np.fromiter(chain.from_iterable(lists), np.int64, starts[-1]), starts


class Aligner:
    """Encodes words with both tokenizers and aligns the tokens; one for each Python worker."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        with open(a_path, encoding="utf-8") as file:
            split = json.load(file)["pre_tokenizer"]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if split["type"] != "ByteLevel" or any(c in p.lstrip(BLANK) for p in pieces for c in (BLANK, "\n", "\t")):
            raise ValueError(f"{a_path} or {b_path} may join characters across the end of a word")
        byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode()
                        for i, p in enumerate(pieces)]
        known = {token: i for i, token in reversed(list(enumerate(self.b_bytes)))}
        self.same = np.array([known.get(token, -1) for token in self.a_bytes], np.int64)
        self.blank = self.b.piece_to_id(BLANK)
        self.a_size, self.b_size = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.numbers = pa.array([f"{i}{mark}".encode() for i in ids for mark in ",|;"], pa.large_binary())
        self.words: dict[bytes, tuple[bytes, bytes, int, int, int]] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Encode and align words: groups as text, linked pairs, and numbers of A tokens, B tokens and groups."""
        texts = [word.decode("utf-8", "replace") for word in words]
        coded = [tokens.ids for tokens in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        # B puts a blank before every text: it stands for the word's own, or is taken off again.
        pieces = self.b.encode([t[1:] if t[0] == " " else t for t in texts], num_threads=1)
        pieces = [ids[1:] if t[0] != " " else ids or [self.blank] for t, ids in zip(texts, pieces)]
        # Words whose bytes a tokenizer changes have no groups. The others' bytes form one row.
        size = np.array([len(w) for w in words])
        right = np.ones(len(words), bool)
        for table, ids in ((self.a_bytes, coded), (self.b_bytes, pieces)):
            spelled = [b"".join([table[i] for i in own]) for own in ids]
            right &= np.fromiter((x == w for x, w in zip(spelled, words)), bool, len(words))
        for k in np.flatnonzero(~right):
            self.words[words[k]] = (b"", b"", 0, 0, 0)
        kept = np.flatnonzero(right).tolist()
        if not kept:
            return
        a, a_at = _row([coded[k] for k in kept])
        b, b_at = _row([pieces[k] for k in kept])
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        # Between two neighbouring ends, of whichever tokenizer, lie the bytes that one pair shares.
        cuts = np.union1d(a_end, b_end)
        of_a, of_b = np.searchsorted(a_end, cuts), np.searchsorted(b_end, cuts)
        links = (a[of_a] * len(self.b_bytes) + b[of_b]).tobytes()
        group_ends = cuts[a_end[of_a] == b_end[of_b]]
        text, text_at = self._spelled(a, np.searchsorted(group_ends, a_end), b, np.searchsorted(group_ends, b_end))
        ends = np.concatenate([[0], np.cumsum(size[right])])
        link_at = (8 * np.searchsorted(cuts, ends, side="right")).tolist()
        n_groups = np.diff(np.searchsorted(group_ends, ends, side="right")).tolist()
        text_at = text_at[a_at + b_at].tolist()
        for i, (k, n_a, n_b) in enumerate(zip(kept, np.diff(a_at).tolist(), np.diff(b_at).tolist())):
            self.words[words[k]] = (text[text_at[i] : text_at[i + 1]], links[link_at[i] : link_at[i + 1]], n_a, n_b, n_groups[i])

    def _spelled(self, a: np.ndarray, of_a: np.ndarray, b: np.ndarray, of_b: np.ndarray) -> tuple[bytes, np.ndarray]:
        """``a1,a2|b1;`` for each group, given every token's group, and where each token's text starts."""
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = (np.append(of[1:] != of[:-1], True) for of in (of_a, of_b))
        order[np.arange(len(a)) + np.searchsorted(of_b, of_a)] = 3 * a + last_a
        order[np.arange(len(b)) + np.searchsorted(of_a, of_b, side="right")] = 3 * b + 2 * last_b
        taken = self.numbers.take(pa.array(order))
        return taken.buffers()[2].to_pybytes(), np.frombuffer(taken.buffers()[1], np.int64)[: len(order) + 1]

    def align(self, texts: pa.Array) -> Iterator[dict]:
        """For runs of documents: ``counts`` (A tokens, B tokens, groups, links), ``groups`` with offsets, and pairs.

        ``document``, ``pair`` and ``times`` list the distinct linked pairs of each document.
        """
        nothing, blank = (pa.scalar(c, pa.large_string()) for c in ("", " "))
        blanked = pc.binary_join_element_wise(nothing, texts.cast(pa.large_string()).fill_null(""), blank)
        for row, data, offsets in text_slices(blanked):
            cuts = word_starts(data, offsets)
            words = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
            ).dictionary_encode()
            distinct = words.dictionary.to_pylist()
            if len(self.words) > REMEMBERED:
                self.words.clear()
            new = [word for word in distinct if word not in self.words]
            if new:
                self._learn(new)
            groups, links, *sizes = zip(*(self.words[word] for word in distinct))
            at, bounds = words.indices.to_numpy(), np.searchsorted(cuts, offsets)
            sizes = np.array(sizes, np.int64)[:, at]
            # A text has no tokens if it is empty or a tokenizer changed any of its bytes.
            whole = np.diff(offsets) > 1
            whole[np.searchsorted(offsets, cuts[:-1][sizes[0] == 0], side="right") - 1] = False
            taken = pa.array(groups, pa.large_binary()).take(words.indices)
            text, ends = taken.buffers()[2], np.frombuffer(taken.buffers()[1], np.int64)[bounds]
            taken = pa.array(links, pa.large_binary()).take(words.indices)
            pairs = np.frombuffer(taken.buffers()[2] or b"", np.int64)
            link_ends = np.frombuffer(taken.buffers()[1], np.int64)[bounds] // 8
            totals = np.concatenate([np.zeros((3, 1), np.int64), np.cumsum(sizes, axis=1)], axis=1)[:, bounds]
            n_links = np.diff(link_ends)
            span = len(self.a_bytes) * len(self.b_bytes)
            found, times = np.unique(
                (np.repeat(np.arange(len(whole)), n_links) * span + pairs)[np.repeat(whole, n_links)], return_counts=True)
            yield {"row": row, "whole": whole, "counts": np.vstack([np.diff(totals), n_links]) * whole,
                   "groups": text, "ends": ends, "document": found // span, "pair": found % span, "times": times}


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(names: tuple[str, str]) -> Aligner:
    if names not in _aligners:
        _aligners[names] = Aligner(shipped(names[0]), shipped(names[1]))
    return _aligners[names]


def default_tokenizers() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
           "a_ids array<int>, b_ids array<int>, times array<int>")


def align_tokens(
    documents: DataFrame, tokenizers: tuple[str, str] | None = None, with_groups: bool = False
) -> DataFrame:
    """Token counts, groups and linked pairs of every document.

    ``groups`` spells the groups out (``a1,a2|b1;a3|b2,b3``) if asked for, and
    ``groups_sha256`` is their digest, '' without tokens. ``a_ids``, ``b_ids``
    and ``times`` list the distinct pairs of linked ids and how often the
    document links them. Null and empty texts, and those that a tokenizer
    changes, have no tokens. ``documents`` has ``doc_id`` and ``text``; other
    columns are ignored and repeated rows stay. An empty table gives no rows.
    """
    names = tuple(ship(documents.sparkSession, path) for path in tokenizers or default_tokenizers())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(names)
        width = len(aligner.b_bytes)
        for batch in batches:
            ids = batch.column("doc_id")
            for part in aligner.align(batch.column("text")):
                n = len(part["whole"])
                starts = pa.array(np.searchsorted(part["document"], np.arange(n + 1)), pa.int32())
                text, ends = memoryview(part["groups"] or b""), part["ends"]
                groups = [bytes(text[a : b - 1]) if w else b"" for a, b, w in zip(ends[:-1], ends[1:], part["whole"])]
                n_a, n_b, n_groups, n_links = part["counts"]
                lists = [pa.ListArray.from_arrays(starts, pa.array(values, pa.int32())) for values in (
                    part["pair"] // width, part["pair"] % width, part["times"])]
                yield pa.record_batch({
                    "doc_id": ids[part["row"] : part["row"] + n], "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                    "n_links": n_links, "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in groups],
                    "groups": pa.array([g.decode() for g in groups] if with_groups else [None] * n, pa.string()),
                    "a_ids": lists[0], "b_ids": lists[1], "times": lists[2]})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, ALIGNED)
    return rows if with_groups else rows.drop("groups")


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("a_ids", "b_ids"))


def linked_pairs(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """How many aligned documents link an A id with a B id: ``a_id``, ``b_id``, ``same_bytes``, ``documents``.

    ``same`` holds for each A id the B id with the same bytes, or -1. Pairs of
    these are added up in a vector of that length, the others by a shuffle.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(same), np.int64)

        def rows(pairs: np.ndarray, n: np.ndarray, alike: bool) -> pa.RecordBatch:
            return pa.record_batch({"a_id": (pairs >> 32).astype(np.int32), "b_id": (pairs & 0xFFFFFFFF).astype(np.int32),
                                    "same_bytes": np.full(len(pairs), alike), "n": n})

        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            a, b = _pairs(batch)
            alike = same[a] == b
            vector += np.bincount(a[alike], minlength=len(vector))
            new, n = np.unique(a[~alike] << 32 | b[~alike], return_counts=True)
            both, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(both)).astype(np.int64)
            pairs = both
            if len(pairs) > COUNTED:
                yield rows(pairs, counts, False)
                pairs, counts = pairs[:0], counts[:0]
        used = np.flatnonzero(vector)
        yield rows(used << 32 | same[used], vector[used], True)
        yield rows(pairs, counts, False)

    partial = materialize(aligned.select("a_ids", "b_ids").mapInArrow(
        count, "a_id int, b_id int, same_bytes boolean, n long"))
    vector = partial.where("same_bytes").groupBy("a_id").agg(
        F.first("b_id").alias("b_id"), F.lit(True).alias("same_bytes"), F.sum("n").alias("documents"))
    others = partial.where("not same_bytes").groupBy("a_id", "b_id").agg(
        F.lit(False).alias("same_bytes"), F.sum("n").alias("documents"))
    return vector.unionByName(others.select(*vector.columns))


def weigh_links(documents: DataFrame, tokenizers: tuple[str, str] | None = None) -> DataFrame:
    """Each document's alignment, weighed by how common its pairs are in all documents.

    Adds to the columns of ``align_tokens``, without the pairs: ``n_best``,
    links to a B id that no other beats for the A id, ties included; and
    ``count_sum``, the documents that hold each link's pair, added up.

    Counts of pairs with the same bytes, one for each A id, and those of common
    pairs, whose number is bounded, are sent to all tasks. Rare pairs are looked
    up by a shuffle.
    """
    spark = documents.sparkSession
    tokenizers = tokenizers or default_tokenizers()
    same = Aligner(*tokenizers).same
    aligned = materialize(align_tokens(documents, tokenizers).withColumn("row", F.monotonically_increasing_id()))
    pairs = materialize(linked_pairs(aligned, same))
    highest = pairs.groupBy("a_id").agg(F.max("documents").alias("highest"))  # a row for each A id at most
    judged = materialize(pairs.join(F.broadcast(highest), "a_id").select(
        "a_id", "b_id", "same_bytes", "documents", (F.col("documents") == F.col("highest")).alias("best")))
    total = judged.where("not same_bytes").agg(F.sum("documents")).first()[0] or 0
    common = F.col("same_bytes") | (F.col("documents") * COMMON_PAIRS > total)
    pair = (F.col("a_id").cast("long") * (1 << 32) + F.col("b_id")).alias("pair")
    table = judged.where(common).select(pair, "documents", "best").orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast(tuple(c.to_numpy() for c in table.columns))
    kept = [c for c in aligned.columns if c not in ("a_ids", "b_ids", "times")]

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = known.value
        for batch in batches:
            a, b = _pairs(batch)
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            starts = batch.column("times").offsets.to_numpy() - batch.column("times").offsets[0].as_py()
            found, place = np.zeros(len(a), bool), np.zeros(len(a), np.int64)
            if len(pairs):
                place = np.minimum(np.searchsorted(pairs, a << 32 | b), len(pairs) - 1)
                found = pairs[place] == (a << 32 | b)
            sums = [np.concatenate([[0], np.cumsum(times * found * weight[place])]) if len(pairs) else
                    np.zeros(len(a) + 1, np.int64) for weight in (best, documents)]
            rare = pa.StructArray.from_arrays(
                [pa.array(x[~found], pa.int32()) for x in (a, b, times)], ["a_id", "b_id", "times"])
            before = np.concatenate([[0], np.cumsum(~found)])
            yield pa.record_batch(
                [batch.column(c) for c in kept] + [pa.array(np.diff(s[starts])) for s in sums]
                + [pa.ListArray.from_arrays(pa.array(before[starts], pa.int32()), rare)],
                [*kept, "n_best", "count_sum", "rare"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.select(*kept).schema)
    weighed = materialize(aligned.mapInArrow(
        resolve, f"{types}, n_best long, count_sum long, rare array<struct<a_id: int, b_id: int, times: int>>"))
    looked_up = weighed.select("row", F.inline("rare")).join(judged.where(~common), ["a_id", "b_id"]).groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"),
        F.sum(F.col("times") * F.col("documents")).alias("more"))
    return weighed.join(looked_up, "row", "left").select(
        *(c for c in kept if c != "row"), (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of all documents and weigh their links."""
    return weigh_links(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
