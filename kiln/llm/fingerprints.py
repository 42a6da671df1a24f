"""Order MinHash: fingerprints that notice edits as well as changed words.

A text is a sequence of three-word k-mers, each numbered by how often it has
occurred before. All of them are hashed once, number included, and dealt by hash into 64 bins.
Every bin keeps its two smallest, puts them back into text order and hashes the
pair. Two texts agree in a bin only if they
share both k-mers in the same order, so moved passages lower the likeness,
which a set-based MinHash would not notice.

Everything is DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import broadcast_if_small

KMER_WORDS = 3
BIN_BITS = 6
# Low bits of a hashed k-mer that hold its place in the text.
PLACE_BITS = 24
# Hash bits of a pair; with the bin number they fill eight hexadecimal digits.
PAIR_BITS = 26
# Bytes of text in one range of neighbouring documents.
RANGE_BYTES = 8_000_000


def _bin(kmer: Column) -> Column:
    return F.shiftrightunsigned(kmer, 64 - BIN_BITS)


def _at(array: str, i: Column) -> Column:
    return F.coalesce(F.get(array, i), F.lit(0).cast("long"))


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the fingerprint of a text column as an array of longs, one for each bin with k-mers.

    Null texts and texts without words have an empty fingerprint.
    """
    place = (1 << PLACE_BITS) - 1
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")
    kmers = F.sort_array(F.transform("_words", lambda w, i: F.xxhash64(
        w, *(F.get("_words", i + k) for k in range(1, KMER_WORDS)))
        .bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("long").bitwiseAND(F.lit(place)))))
    # Equal k-mers are neighbours now. The first of each keeps its hash; the r-th
    # later one, at place j, is hashed anew with its number, its distance from
    # the first.
    places = F.sequence(F.lit(0), F.size("_kmers") - 1)

    def again(j: Column) -> Column:
        return (j > 0) & (_at("_kmers", j).bitwiseXOR(_at("_kmers", F.greatest(j - 1, F.lit(0)))).between(0, place))

    def numbered(j: Column, r: Column) -> Column:
        kmer = _at("_kmers", j)
        return (F.xxhash64(F.shiftright(kmer, PLACE_BITS), j - F.get("_firsts", j - r - 1))
                .bitwiseAND(F.lit(~place)).bitwiseOR(kmer.bitwiseAND(F.lit(place))))

    repeats = F.when(F.size("_kmers") > 1, F.filter(places, again))
    firsts = F.when(F.size("_repeats") > 0, F.filter(places, lambda j: ~again(j)))
    renumbered = F.when(F.size("_repeats") > 0, F.sort_array(F.concat(
        F.transform("_firsts", lambda j: _at("_kmers", j)), F.transform("_repeats", numbered)))).otherwise(F.col("_kmers"))
    # The two smallest of a bin are those whose second neighbour below is in another bin.
    least = F.filter("_kmers", lambda v, i: (i < 2) | (_bin(v) != _bin(F.get("_kmers", F.greatest(i - 2, F.lit(0))))))

    def pair(v: Column, i: Column) -> Column:
        other = F.get("_least", i + 1)
        other = F.when(_bin(other) == _bin(v), other)
        first = other.isNull() | (v.bitwiseAND(F.lit(place)) <= other.bitwiseAND(F.lit(place)))
        a, b = (F.shiftright(x, PLACE_BITS) for x in (v, other))
        hashed = F.when(first, F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))
        return F.shiftleft(_bin(v), PAIR_BITS).bitwiseOR(F.shiftrightunsigned(hashed, 64 - PAIR_BITS))

    starts = F.filter(F.transform("_least", lambda v, i: F.when(
        (i == 0) | (_bin(v) != _bin(F.get("_least", F.greatest(i - 1, F.lit(0))))), pair(v, i))),
        lambda x: x.isNotNull())
    return (rows.withColumn("_words", words).withColumn("_kmers", kmers).drop("_words")
            .withColumn("_repeats", repeats).withColumn("_firsts", firsts).withColumn("_kmers", renumbered)
            .drop("_repeats", "_firsts").withColumn("_least", least).drop("_kmers").withColumn(name, starts).drop("_least"))


def likeness(a: Column, b: Column) -> Column:
    """Share of bins in which two fingerprints agree, from 0 to 1; two empty ones agree fully."""
    def bins(x: Column) -> Column:
        return F.transform(x, lambda v: F.shiftright(v, PAIR_BITS))

    used = F.size(F.array_union(bins(a), bins(b)))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / used)


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 8, "0")), "")


def in_ranges(rows: DataFrame, key: str, ranges: int) -> DataFrame:
    """Adds ``_range``, which grows with ``key`` and has about as many rows for each value, however keys lie."""
    ranges = max(2, ranges)
    shares = [k / ranges for k in range(1, ranges)]
    bounds = rows.agg(F.percentile_approx(key, shares, max(10_000, 10 * ranges))).first()[0]
    splits = [-math.inf, *sorted(set(map(float, bounds or [0]))), math.inf]
    # Large keys may be rounded, which keeps their order.
    return Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(
        rows.withColumn("_key", F.col(key).cast("double"))).drop("_key")


def with_next(rows: DataFrame, key: str, value: str, name: str, total_bytes: int) -> DataFrame:
    """Adds ``value`` of the row with the next smaller ``key``; the last row gets that of the first.

    ``key`` is a unique long. Rows are dealt into ranges of keys and looked up
    within them; only the first row of each range crosses over to another.
    """
    ranges = total_bytes // RANGE_BYTES + rows.sparkSession.sparkContext.defaultParallelism
    dealt = in_ranges(rows, key, ranges)

    # One row for each range: its first key, and the range that comes before it in this order.
    tops = dealt.groupBy("_range").agg(F.max(key).alias("_top"))
    first = tops.agg(F.max("_top").alias("_first"))
    after = tops.select(F.col("_range").alias("_before"), F.lead("_top").over(
        Window.orderBy(F.desc("_range"))).alias("_top")).join(first).select(
            "_before", F.coalesce("_top", "_first").alias("_top"))
    after = broadcast_if_small(after)
    crossing = rows.join(after, rows[key] == after["_top"]).select(
        F.col("_before").alias("_range"), F.col(value).alias("_crossing"))

    within = Window.partitionBy("_range").orderBy(F.desc(key))
    found = (dealt.withColumn("_next", F.lead(value).over(within))
             .withColumn("_last", F.lead(key).over(within).isNull()))
    return (found.join(crossing, "_range").withColumn(name, F.when(F.col("_last"), F.col("_crossing"))
                                                      .otherwise(F.col("_next")))
            .drop("_range", "_next", "_last", "_crossing"))


def edit_sensitivity(documents: DataFrame) -> DataFrame:
    """How alike each text is to an edited version of itself, and to the next document.

    The edited version has the last third of its characters replaced by the
    first as many of the next document in descending order of ``doc_id``
    (unique); the last document is followed by the first. Returns ``doc_id``,
    ``n_chars``, ``edited``, ``fingerprint``, ``edited_fingerprint`` (arrays),
    ``near_edited`` and ``near_next``. Null texts count as empty; other columns
    are ignored; an empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    own = with_fingerprint(texts, "text", "fingerprint").select(
        "doc_id", F.struct("text", "fingerprint").alias("own"))
    paired = with_next(own, "doc_id", "own", "next", size).select(
        "doc_id", "own.text", "own.fingerprint", F.length("own.text").alias("n_chars"), "next")
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = paired.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.col("n_chars") - cut), F.substring("next.text", F.lit(1), cut)))
    return with_fingerprint(edited, "edited", "edited_fingerprint").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next.fingerprint")).alias("near_next"))


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited versions, with the likeness between them."""
    return edit_sensitivity(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")
