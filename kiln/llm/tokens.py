"""Token ids of whole text columns, for BPE tokenizers that drop white space.

Such a tokenizer never joins characters across white space. A text column is
therefore split at ASCII white space, each distinct chunk is encoded once, and
the ids are gathered back in text order without a Python loop over words.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Distinct chunks whose ids a task remembers; beyond it the memory starts anew.
REMEMBERED = 400_000
# Texts encoded at once: what this needs is many times their size.
ENCODED_BYTES = 2_000_000

# What the supported files do: normalise to NFC, lower-case, and match these pieces.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Visible ASCII and the letters of Latin-1 and Latin Extended-A, for which lower
# case and pieces are simple. U+0130 grows when lower-cased. Other text and
# special tokens ("<|...|>") go to the library as a whole.
_SIMPLE = re.compile("[!-~À-ÖØ-öø-įı-ſ]*")
_LETTERS = "a-zß-öø-ſ"
_SIMPLE_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")


def byte_symbols() -> list[str]:
    """The visible character that byte-level BPE vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    symbols = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [symbols[b] for b in range(256)]


class WordEncoder:
    """Encodes text columns; ``encode_piece`` may replace the library's BPE for one piece."""

    def __init__(self, path: str, encode_piece: Callable[[str], Iterable[int]] | None = None):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"].get("Regex")
        if [n["type"] for n in spec["normalizer"]["normalizers"]] != NORMALIZERS or split != PIECES:
            raise ValueError(f"{path} does not split text the way this encoder does")
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        model = self.library.model
        self.encode_piece = encode_piece or (lambda piece: [t.id for t in model.tokenize(piece)])
        self.to_symbols = dict(enumerate(byte_symbols()))
        self.pieces: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        known = self.pieces.get(piece)
        if known is None:
            symbols = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.to_symbols)
            known = np.fromiter(self.encode_piece(symbols), np.uint32).tobytes()
            self.pieces[piece] = known
        return known

    def _chunk(self, chunk: str) -> bytes:
        if _SIMPLE.fullmatch(chunk) and "<|" not in chunk:
            return b"".join(map(self._piece, _SIMPLE_PIECES.findall(chunk.lower())))
        return np.array(self.library.encode(chunk, add_special_tokens=False).ids, np.uint32).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (null: none), and the offsets between the texts."""
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = words.flatten().dictionary_encode()
        found = []
        for chunk in coded.dictionary.to_pylist():
            ids = self.chunks.get(chunk)
            if ids is None:
                ids = self.chunks[chunk] = self._chunk(chunk)
            found.append(ids)
        if len(self.chunks) > REMEMBERED:
            self.chunks.clear()
            self.pieces.clear()
        taken = pa.array(found, pa.large_binary()).take(coded.indices)
        ids = np.frombuffer(taken.buffers()[2] or b"", np.uint32)
        bounds = np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1] // 4
        return ids, bounds[words.offsets.to_numpy()]


def in_parts(batches: Iterable[pa.RecordBatch], limit: int = ENCODED_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of ``text``, or of one row where its text is longer."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        ends, row = np.cumsum(sizes, dtype=np.int64), 0
        while row < len(batch):
            before = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(row, end - row)
            row = end


def default_tokenizer() -> str:
    """The tokenizer file used when a caller names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


_shipped: dict[tuple[str, str], str] = {}


def ship(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to all executors; ``shipped`` finds it there by the returned name."""
    key = (spark.sparkContext.applicationId, path)
    if key not in _shipped:
        spark.sparkContext.addFile(path)
        _shipped[key] = os.path.basename(path)
    return _shipped[key]


def shipped(name: str) -> str:
    return SparkFiles.get(name)


_encoders: dict[tuple, object] = {}


def cached(kind: Callable[[str], object], name: str):
    """One encoder for each Python worker, kept between tasks."""
    path = shipped(name)
    if (kind, path) not in _encoders:
        _encoders[kind, path] = kind(path)
    return _encoders[kind, path]
