"""How filters interact: what each removes in every order, and its fair share.

A document that fails several filters is removed by whichever comes first, so
a filter's own count depends on the order. For every part of the corpus, the
removal game gives each set of filters the number of documents that it
removes. Its potential (Hart and Mas-Colell) follows from smaller sets,

    P(S) = (removed(S) + sum of P(S without i) for i in S) / |S|,

and a filter's Shapley value, its mean over all orders, is the potential of
all filters minus that without it. What a filter removes at a step of an order
is the difference between two sets.

The corpus is first reduced to counts per part and set of failed filters: at
most 32 rows for each part, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 200
MIN_DISTINCT_PCT = 50
MAX_CAPITALS_PCT = 2
SYMBOLS = "[#$%&*|]"

# One letter for each filter, in order of its bit in ``failed``.
FILTERS = "ABCDE"
COUNTS = ("documents", "good", "toxic")


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as bits: few words, few distinct ones, capitals, symbols."""
    words = F.array_remove(F.split(text, WHITE), "")
    n_words, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = (n_words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PCT * n_words,
              100 * capitals > MAX_CAPITALS_PCT * F.length(text), text.rlike(SYMBOLS))
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (their source) and ``failed`` filters: ``documents``, ``good``, ``toxic``.

    Filter E fails a document whose text a smaller ``doc_id`` also has. Null
    texts and sources count as empty; documents without a label as neither good
    nor toxic; a document repeated under its own id is no copy, and each
    repetition counts. Copies are counted by the digest of their text before
    they are shuffled, so a text that a third of all documents share is a few rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    judged = documents.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                              F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    kinds = ["digest", "part", "failed", "good", "toxic"]
    labelled = judged.join(marks, "doc_id", "left").select(
        "doc_id", "digest", "part", "failed", F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"))
    # Where one text occurs: how many rows, and how many of them have the smallest id there.
    same_id = labelled.groupBy("doc_id", *kinds).agg(F.count(F.lit(1)).alias("n"))
    places = same_id.groupBy(*kinds).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    smallest = places.groupBy("digest").agg(F.min("first.doc_id").alias("smallest"))
    own = F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = places.join(smallest, "digest").select(*kinds[1:], F.inline(F.array(
        F.struct(own.alias("n"), F.lit(0).alias("copy")),
        F.struct((F.col("n") - own).alias("n"), F.lit(1 << FILTERS.index("E")).alias("copy")))))
    return split.groupBy("part", (F.col("failed") + F.col("copy")).alias("failed")).agg(
        F.sum("n").alias("documents"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")).filter("documents > 0")


def potentials(removed: list[int], filters: int) -> list[int]:
    """The potential of every set of filters, times the number of orders, which keeps it whole."""
    scale, found = factorial(filters), [0] * len(removed)
    for coalition in range(1, len(removed)):
        members = [i for i in range(filters) if coalition >> i & 1]
        found[coalition] = (scale * removed[coalition] + sum(found[coalition ^ 1 << i] for i in members)) // len(members)
    return found


RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def audit_filters(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For each part, every order of the filters and every step: what the filter there does.

    ``counts`` are those of ``failure_counts``, with one bit of ``failed`` for
    each letter of ``filters``. ``shapley`` is the filter's removals summed over
    all orders. Parts appear as they occur; no documents give no rows.
    """
    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = (1 << len(filters)) - 1
        for batch in batches:
            for row in batch.itertuples():
                removed = {c: [sum(r[c] for r in row.counts if r["failed"] & s) for s in range(every + 1)] for c in COUNTS}
                total = sum(r["documents"] for r in row.counts)
                potential, gone = potentials(removed["documents"], len(filters)), removed["documents"]
                steps = []
                for order in permutations(range(len(filters))):
                    name, before = "".join(filters[i] for i in order), 0
                    for step, i in enumerate(order, start=1):
                        after = before | 1 << i
                        here = gone[after] - gone[before]
                        steps.append((
                            row.part, name, step, total - gone[after], here, gone[1 << i] - here,
                            gone[every] - gone[every ^ 1 << i], removed["good"][after] - removed["good"][before],
                            removed["toxic"][after] - removed["toxic"][before],
                            potential[every] - potential[every ^ 1 << i]))
                        before = after
                yield pd.DataFrame(steps, columns=[column.split()[0] for column in RESULT.split(", ")])

    # At most one entry for each set of filters.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("counts"))
    return parts.mapInPandas(audit, RESULT)


def audited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the five filters over all documents, with the labels to show what is lost."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(failure_counts(documents, labels))
