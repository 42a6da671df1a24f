"""Quality scores by nearest-neighbour voting in a latent semantic space.

Texts become weighted counts of hashed three-byte sequences, and of words that
repeat one of the two before them. A truncated
singular value decomposition of a bounded sample of labelled texts gives a
latent space, in which every document is compared by exact cosine with all
sampled texts, block by block. The nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.text_hashing import text_slices, word_hashes

# Labelled texts at most; they are sent to every task (about 1.6 MB).
SAMPLE_TEXTS = 6_000
HASHED_BITS = 11
# Distances at which repeated words are counted, and how many byte sequences one
# such word stands for.
REPEAT_DISTANCES = (1, 2)
REPEAT_WEIGHT = 8
LATENT = 64
NEIGHBOURS = 15
# Similarities are raised to this power, so that the closest texts weigh most.
SHARPNESS = 8
THRESHOLD = 0.3


class Model(NamedTuple):
    weights: np.ndarray  # inverse document frequency of each count
    projection: np.ndarray
    vectors: np.ndarray  # of the labelled texts, unit length
    labels: np.ndarray


def counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Damped counts of hashed byte sequences and repeated words, a row for each text."""
    size = 1 << HASHED_BITS
    for _, data, offsets in text_slices(texts):
        rows = np.zeros((len(offsets) - 1, size), np.float32)
        if len(data) > 2:
            wide = data.astype(np.uint32)
            code = (wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]) * np.uint32(2654435761)
            row = np.repeat(np.arange(len(rows)), np.diff(offsets))[:-2]
            # Sequences that reach into the next text do not count.
            inside = np.arange(len(code)) + 2 < offsets[row + 1]
            at = row[inside] * size + (code[inside] >> np.uint32(32 - HASHED_BITS))
            rows = np.bincount(at, minlength=rows.size).reshape(rows.shape).astype(np.float32)
        words, bounds = word_hashes(data, offsets)
        owner = np.repeat(np.arange(len(rows)), np.diff(bounds))
        repeats = []
        for k in REPEAT_DISTANCES:
            again = (words[k:] == words[:-k]) & (owner[k:] == owner[:-k])
            repeats.append(REPEAT_WEIGHT * np.bincount(owner[k:][again], minlength=len(rows)).astype(np.float32))
        yield np.sqrt(np.column_stack((rows, *repeats)))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row.astype(np.float16).tobytes() for part in counts(batch.column("text")) for row in part]
        yield pa.record_batch({"label": batch.column("label"), "counts": pa.array(rows, pa.binary())})


def fit(labelled: DataFrame, sample: int = SAMPLE_TEXTS) -> Model:
    """Fit on at most ``sample`` rows of ``text`` and ``label`` (0 or 1; null labels are left out).

    The sample is chosen by a hash of the text, so it is the same in every run.
    Without any labelled text, every score will be 0.5.
    """
    chosen = (labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label"))
              .withColumn("order", F.xxhash64("text", "label")).orderBy("order").limit(sample))
    table = chosen.select("text", "label").mapInArrow(_counted, "label int, counts binary").toArrow()
    if not table.num_rows:
        # One neighbour that is near no text and has no opinion.
        size = next(counts(pa.array([""]))).shape[1]
        return Model(np.ones(size, np.float32), np.zeros((size, LATENT), np.float32),
                     np.zeros((1, LATENT), np.float32), np.array([0.5], np.float32))
    raw = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.float16)
    rows = raw.reshape(table.num_rows, -1).astype(np.float32)
    weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 1
    rows = _unit(rows * weights)
    _, directions = np.linalg.eigh(rows.T @ rows)
    projection = np.ascontiguousarray(directions[:, -LATENT:])
    return Model(weights, projection, _unit(rows @ projection), table.column("label").to_numpy().astype(np.float32))


def vote(model: Model, rows: np.ndarray) -> np.ndarray:
    """Share of the votes for label 1; a text without any sequence gets the sample's share."""
    near = _unit(_unit(rows * model.weights) @ model.projection) @ model.vectors.T
    k = min(NEIGHBOURS, near.shape[1])
    nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, nearest, axis=1), 0) ** SHARPNESS
    total = weight.sum(axis=1)
    share = (weight * model.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-30)
    return np.clip(np.where(total > 0, share, model.labels.mean()), 0, 1)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Adds ``score``, from 0 to 1, to every row's ``doc_id``: ``doc_id``, ``score``.

    Only ``text`` is looked at; null texts count as empty. An empty table gives
    an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [vote(shared.value, part) for part in counts(batch.column("text"))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": np.concatenate([np.zeros(0), *votes]).astype(np.float64)})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scored, "doc_id long, score double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels; the rest are held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    # Chosen among the labels first, so that only the texts to learn from are moved: SAMPLE_TEXTS rows at most.
    chosen = (labels.where(~held_out & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE_TEXTS))
    model = fit(documents.join(F.broadcast(chosen), "doc_id"))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
